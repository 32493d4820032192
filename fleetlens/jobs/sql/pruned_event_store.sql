-- uses: event_dependents
SELECT table_name, CASE WHEN purged THEN 'archived' ELSE 'kept' END AS destination, count(*) AS row_count,
       min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM (
    SELECT 'agent_events' AS table_name, event_id,
           date_created < (SELECT event_cutoff FROM retention_settings) AS purged
    FROM agent_events
    UNION ALL
    SELECT source_table, event_id, event_id < boundary_event_id FROM event_dependents
)
GROUP BY ALL
