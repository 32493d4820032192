SELECT m.rule_id, m.rule_name, m.enabled, count(e.event_id) AS event_count, count(DISTINCT e.host_id) AS host_count,
       count(DISTINCT nullif(e.antibody_id, 0)) AS file_count, count(DISTINCT e.event_time::DATE) AS active_days,
       max(e.event_time) AS last_fired
FROM custom_rules m
JOIN custom_rules r ON r.rule_id = m.rule_id OR r.master_rule_id = m.rule_id
LEFT JOIN agent_events e ON e.rule_id = r.rule_id AND e.rule_type IS NULL AND e.event_time > '2024-01-03'
WHERE m.rule_type = 17 AND m.deleted = 0 AND (m.master_rule_id IS NULL OR m.master_rule_id IN (0, -1))
GROUP BY ALL
