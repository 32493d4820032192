WITH counts AS (
    SELECT h.host_id, day, count(event_id) AS event_count
    FROM (SELECT DISTINCT host_id, DATE '2024-01-10' + unnest(range(21))::INT AS day FROM agent_events) h
    LEFT JOIN agent_events e ON e.host_id = h.host_id AND date_created::DATE = day
    GROUP BY ALL
),
usual AS (SELECT *, (median(event_count) OVER (PARTITION BY host_id))::BIGINT AS usual_count FROM counts),
spread AS (SELECT *, (median(abs(event_count - usual_count)) OVER (PARTITION BY host_id))::BIGINT AS deviation
    FROM usual)
SELECT *, (event_count - usual_count) / greatest(deviation, 1) AS score FROM spread WHERE score >= 10
