-- uses: named_events
SELECT e.*, r.rule_name AS own_rule_name, coalesce(m.rule_name, r.rule_name) AS rule_name
FROM named_events e
LEFT JOIN custom_rules r ON r.rule_id = CASE WHEN e.rule_type IS NULL THEN e.rule_id END
LEFT JOIN custom_rules m ON m.rule_id = r.master_rule_id
WHERE regexp_full_match(kind, 'file approved \((custom rule|local approval|system update|updater)\) *')
