-- uses: rule_approval_events
SELECT event_time::DATE AS day, rtrim(kind, ' ') AS subtype, lower(rtrim(e.rule_name, ' ')) AS rule_name,
       count(*) AS event_count
FROM rule_approval_events e
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
