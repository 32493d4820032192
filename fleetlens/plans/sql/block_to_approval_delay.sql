-- uses: named_events
WITH history AS (
    SELECT host_id, antibody_id, event_time, kind, starts_with(kind, 'execution block') AS is_block,
           min(event_time) FILTER (starts_with(kind, 'execution block'))
               OVER (PARTITION BY host_id, antibody_id) AS first_blocked
    FROM named_events
    WHERE host_id IS NOT NULL AND event_time IS NOT NULL AND antibody_id <> 0
),
answered AS (
    SELECT *, min(event_time) FILTER (starts_with(kind, 'file approved') AND event_time >= first_blocked)
                  OVER (PARTITION BY host_id, antibody_id) AS approved_at
    FROM history
)
SELECT host_id, antibody_id, first_blocked, approved_at,
       (epoch_us(approved_at) - epoch_us(first_blocked)) / 1e6 AS wait_seconds,
       count(*) - count(*) FILTER (event_time > approved_at) AS blocks_before,
       count(*) FILTER (event_time > approved_at) AS blocks_after
FROM answered
WHERE is_block
GROUP BY host_id, antibody_id, first_blocked, approved_at
