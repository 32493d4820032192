SELECT sum(ab_queue_size)::BIGINT AS agent_file_backlog, sum(event_queue_size)::BIGINT AS agent_event_backlog,
       (SELECT count(*) FROM holder_rows WHERE source_table = 'temp_antibody_instances') AS server_file_backlog
FROM hostmain
WHERE deleted = 0 AND last_poll_date > '2024-01-30'
