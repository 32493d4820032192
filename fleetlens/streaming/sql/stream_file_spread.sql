SELECT antibody_id, count(*) AS host_count, min(sighted) AS first_seen, list(sighted ORDER BY sighted)[5] AS spread_at
FROM (
    SELECT antibody_id, host_id, min(event_time) AS sighted
    FROM agent_events
    WHERE subtype = 1003 AND antibody_id <> 0 AND host_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
GROUP BY antibody_id
HAVING count(*) >= 5
