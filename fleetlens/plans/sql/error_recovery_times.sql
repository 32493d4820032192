-- uses: named_events
WITH aftermath AS (
    SELECT f.event_id, f.host_id, f.event_time AS error_time, e.event_time, e.kind,
           min(e.event_time) FILTER (rtrim(e.kind, ' ') = 'cache check complete')
               OVER (PARTITION BY f.event_id) AS recovered_at
    FROM named_events f
    LEFT JOIN named_events e ON e.host_id = f.host_id
        AND e.event_time > f.event_time AND e.event_time < f.event_time + INTERVAL 24 HOUR
    WHERE rtrim(f.kind, ' ') = 'agent database error' AND f.host_id IS NOT NULL AND f.event_time IS NOT NULL
)
SELECT event_id, host_id, error_time, min(event_time) FILTER (rtrim(kind, ' ') = 'agent restart') AS restarted_at,
       recovered_at, (epoch_us(recovered_at) - epoch_us(error_time)) / 1e6 AS recovery_seconds,
       count(*) FILTER (starts_with(kind, 'execution block') AND (recovered_at IS NULL OR event_time < recovered_at))
           AS blocks_meanwhile
FROM aftermath
GROUP BY event_id, host_id, error_time, recovered_at
