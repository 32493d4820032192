-- uses: event_log_extent
SELECT CASE WHEN event_id < boundary_event_id THEN 'DELETE' ELSE 'KEEP' END AS action, count(*) AS row_count,
       boundary_event_id
FROM agent_events
JOIN event_log_extent ON is_too_large
GROUP BY ALL
