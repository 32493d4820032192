-- uses: rule_matches
SELECT e.event_id, host_id, event_time, m.rule_id IS NOT NULL AS covered, m.rule_id, master_rule_id, rule_name
FROM candidate_events e
LEFT JOIN rule_matches m ON m.event_id = e.event_id AND place = 1
