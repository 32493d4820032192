-- uses: enforcement_events
SELECT window_start, policy_key AS policy, count(*) AS event_count, count(DISTINCT host_id) AS host_count
FROM (
    SELECT policy_key, host_id,
           time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM named_events
    JOIN enforcement_events USING (event_id)
    WHERE block_outcome <> 'Allowed' AND event_time IS NOT NULL
)
GROUP BY ALL
