SELECT event_time::DATE AS day,
       CASE WHEN event_time IS NULL OR date_created IS NULL THEN 'no_time' WHEN host_id IS NULL THEN 'no_host'
            WHEN subtype IS NULL THEN 'no_subtype' ELSE 'stored' END AS outcome,
       count(*) AS event_count, min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM agent_events
GROUP BY ALL
