-- uses: event_dependents
SELECT source_table, CASE WHEN event_id < boundary_event_id THEN 'DELETE' ELSE 'KEEP' END AS action,
       count(*) AS row_count, boundary_event_id
FROM event_dependents
GROUP BY ALL
