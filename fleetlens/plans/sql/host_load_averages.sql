SELECT (SELECT count(*) FROM hostmain WHERE deleted = 0) AS non_deleted_hosts, count(*) AS hosts_included,
       trunc(avg(ab_queue_diff + total_ab_operations_diff))::BIGINT AS avg_file_operations,
       trunc(avg(total_events_diff))::BIGINT AS avg_events
FROM hostmain
WHERE perf_last_poll > '2024-01-30'
