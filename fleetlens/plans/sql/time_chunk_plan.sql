-- uses: unapproved_candidates
WITH RECURSIVE windows (row_cap, chunk_start, chunk_end, depth) AS (
    SELECT unnest([300000, 1000, 20]), TIMESTAMP '2024-01-24', TIMESTAMP '2024-01-31', 0
    UNION ALL
    SELECT row_cap, unnest([chunk_start, middle]), unnest([middle, chunk_end]), depth + 1
    FROM (SELECT *, make_timestamp((epoch_us(chunk_start) + epoch_us(chunk_end)) // 2) AS middle FROM windows)
    WHERE chunk_end - chunk_start > INTERVAL 5 MINUTE
      AND row_cap < (SELECT count(*)
          FROM unapproved_candidates WHERE event_time >= chunk_start AND event_time < chunk_end)
)
SELECT row_cap, chunk_start, chunk_end, depth, count(event_id) AS candidate_count, count(event_id) <= row_cap AS fits
FROM windows
LEFT JOIN unapproved_candidates ON event_time >= chunk_start AND event_time < chunk_end
GROUP BY row_cap, chunk_start, chunk_end, depth
HAVING fits OR chunk_end - chunk_start <= INTERVAL 5 MINUTE
