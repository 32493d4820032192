-- uses: named_events
SELECT policy_key AS policy,
       (row_number() OVER (PARTITION BY policy_key ORDER BY count(DISTINCT host_id) DESC, count(*) DESC,
           antibody_id))::INT
           AS file_rank,
       antibody_id, file_hash, count(DISTINCT host_id) AS host_count, count(*) AS block_count,
       count(DISTINCT lower(rtrim(username, ' '))) AS user_count, max(event_time) AS last_blocked
FROM named_events
LEFT JOIN antibodies USING (antibody_id)
WHERE starts_with(kind, 'execution block') AND antibody_id <> 0 AND event_time >= '2024-01-17'
  AND event_time < '2024-01-31'
GROUP BY policy_key, antibody_id, file_hash
QUALIFY file_rank <= 20
