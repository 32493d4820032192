-- uses: rule_approval_events
SELECT min(subtype_text) AS subtype, min(e.rule_name) AS rule_name, count(*) AS event_count, event_time::DATE AS day
FROM rule_approval_events e
WHERE event_time > '2024-01-03'
GROUP BY rtrim(kind, ' '), lower(rtrim(e.rule_name, ' ')), event_time::DATE
