SELECT first_id AS event_id, host_id, event_time, subtype, copies, first_received, last_received
FROM (
    SELECT * EXCLUDE (event_id, date_created), min(event_id) AS first_id, count(*) AS copies,
           min(date_created) AS first_received, max(date_created) AS last_received
    FROM agent_events
    GROUP BY ALL
)
