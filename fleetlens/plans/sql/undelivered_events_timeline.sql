SELECT moment, count(event_id) AS waiting_events, count(DISTINCT host_id) AS waiting_hosts,
       min(event_time) AS oldest_event_time
FROM range(TIMESTAMP '2024-01-10', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR) hours (moment)
LEFT JOIN agent_events ON event_time <= moment AND moment < date_created
GROUP BY moment
