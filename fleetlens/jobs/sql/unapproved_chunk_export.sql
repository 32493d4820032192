-- uses: unapproved_candidates
WITH RECURSIVE windows (row_cap, chunk_start, chunk_end) AS (
    SELECT least(greatest((count(*) + 7) // 8, 1), 300000), TIMESTAMP '2024-01-24', TIMESTAMP '2024-01-31'
    FROM unapproved_candidates
    UNION ALL
    SELECT row_cap, unnest([chunk_start, middle]), unnest([middle, chunk_end])
    FROM (SELECT *, make_timestamp((epoch_us(chunk_start) + epoch_us(chunk_end)) // 2) AS middle FROM windows)
    WHERE chunk_end - chunk_start > INTERVAL 5 MINUTE
      AND row_cap < (SELECT count(*)
          FROM unapproved_candidates WHERE event_time >= chunk_start AND event_time < chunk_end)
),
chunks AS (
    SELECT strftime(chunk_start, '%Y%m%d-%H%M%S_') || strftime(chunk_end, '%Y%m%d-%H%M%S') AS chunk_name,
           count(event_id) <= row_cap AS fits, count(event_id) AS row_count,
           min(event_id) AS min_event_id, max(event_id) AS max_event_id
    FROM windows
    LEFT JOIN unapproved_candidates ON event_time >= chunk_start AND event_time < chunk_end
    GROUP BY row_cap, chunk_start, chunk_end
    HAVING fits OR chunk_end - chunk_start <= INTERVAL 5 MINUTE
)
SELECT chunk_name, 'written' AS status, row_count, min_event_id, max_event_id FROM chunks WHERE fits
UNION ALL
SELECT chunk_name, 'too_large', NULL, NULL, NULL FROM chunks WHERE NOT fits
