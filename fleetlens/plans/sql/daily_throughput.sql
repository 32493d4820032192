WITH days AS (
    SELECT execution_time::DATE AS day, coalesce(sum(output_size), 0)::BIGINT AS fo_processed,
           coalesce(sum(duration_ms), 0)::BIGINT AS fo_ms
    FROM task_executions
    WHERE execution_time >= '2024-01-10' AND task_name ILIKE 'ProcessFileInstances%'
    GROUP BY ALL
),
counted AS (
    SELECT *,
           (SELECT nullif(count(*), 0) FROM antibodies WHERE creation_date::DATE = day) AS files_created,
           (SELECT nullif(count(*), 0) FROM antibody_instances WHERE date_created::DATE = day) AS instances_created,
           (SELECT nullif(count(*), 0) FROM holder_rows WHERE source_table = 'file_rules' AND row_date::DATE = day)
               AS file_rules_created,
           (SELECT nullif(count(*), 0) FROM agent_events WHERE date_created::DATE = day) AS event_total,
           (SELECT CASE WHEN count(*) > 0 THEN count(DISTINCT host_id) END
               FROM agent_events WHERE date_created::DATE = day)
               AS event_hosts,
           (SELECT sum(duration_ms)::BIGINT FROM task_executions WHERE execution_time::DATE = day) AS task_ms
    FROM days
)
SELECT day, fo_processed, files_created, instances_created, file_rules_created,
       ((fo_ms + sign(fo_ms)::INT * 18000) // 36000 * 0.01)::DECIMAL(18, 2) AS fo_hours,
       fo_processed // nullif(event_hosts, 0) AS fo_per_host, event_total, event_hosts,
       event_total // nullif(event_hosts, 0) AS events_per_host,
       ((task_ms + sign(task_ms)::INT * 18000) // 36000 * 0.01)::DECIMAL(18, 2) AS task_hours
FROM counted
