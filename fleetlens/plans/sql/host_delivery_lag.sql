SELECT host_id, count(*) AS event_count, count(*) FILTER (delay < 0) AS ahead_events,
       count(*) FILTER (delay > 3600) AS late_events, count(*) FILTER (event_time < latest) AS out_of_order_events,
       median(delay) AS median_lag, max(delay) AS max_lag
FROM (
    SELECT host_id, event_time, (epoch_us(date_created) - epoch_us(event_time)) / 1e6 AS delay,
           max(event_time) OVER (PARTITION BY host_id ORDER BY event_id) AS latest
    FROM agent_events
    WHERE host_id IS NOT NULL AND event_time IS NOT NULL AND date_created IS NOT NULL
)
GROUP BY host_id
