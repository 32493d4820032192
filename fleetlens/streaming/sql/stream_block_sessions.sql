-- uses: named_events
WITH blocks AS (
    SELECT host_id, event_time, antibody_id,
           event_time - lag(event_time)
               OVER (PARTITION BY host_id ORDER BY event_time) > INTERVAL 30 MINUTE AS follows_pause
    FROM named_events
    WHERE starts_with(kind, 'execution block') AND host_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT host_id, min(event_time) AS first_block, max(event_time) AS last_block, count(*) AS block_count,
       count(DISTINCT nullif(antibody_id, 0)) AS file_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY host_id ORDER BY event_time) AS session_no
    FROM blocks)
GROUP BY host_id, session_no
