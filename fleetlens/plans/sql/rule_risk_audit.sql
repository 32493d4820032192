-- uses: rule_approval_events, signed_files
SELECT coalesce(master_id, rule_id) AS rule_id, if(master_id IS NULL, rule_name, master_name) AS rule_name,
       count(DISTINCT antibody_id) AS approved_files,
       count(DISTINCT antibody_id) FILTER (is_risky) AS risky_files,
       count(DISTINCT host_id) FILTER (is_risky) AS exposed_hosts,
       max(event_time) FILTER (is_risky) AS last_risky_approval
FROM rule_approval_events
LEFT JOIN (SELECT child.rule_id, master.rule_id AS master_id, master.rule_name AS master_name
           FROM custom_rules child JOIN custom_rules master ON master.rule_id = child.master_rule_id) USING (rule_id)
LEFT JOIN (SELECT antibody_id, threat > 0 OR state_key = 'banned' AS is_risky FROM signed_files) USING (antibody_id)
WHERE rtrim(kind, ' ') = 'file approved (custom rule)' AND event_time > '2024-01-03'
  AND antibody_id <> 0 AND rule_type IS NULL AND rule_id IS NOT NULL
GROUP BY 1, 2
HAVING risky_files > 0
