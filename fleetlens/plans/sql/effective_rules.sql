-- uses: code_texts
SELECT * FROM (
    SELECT c.rule_id, c.master_rule_id, m.rule_name,
           CASE WHEN c.op_type <> m.exec_op_type THEN '' ELSE coalesce(x.entry_text, '') END AS execute_action,
           CASE WHEN c.op_type <> m.op_type THEN '' ELSE coalesce(w.entry_text, '') END AS write_action,
           coalesce(c.path_pattern, m.path_pattern) AS path, coalesce(c.procname, m.procname) AS process,
           coalesce(m.user_names, '*') AS user_names, coalesce(m.policy_name, 'All Policies') AS policy,
           m.date_modified,
           -(coalesce(m.priority_bucket, c.priority_bucket) * 100000000 + coalesce(m.group_priority, 0) * 100000
             + coalesce(m.priority, 0) + coalesce(c.priority, 0)) AS rule_rank
    FROM custom_rules m
    JOIN custom_rules c ON c.master_rule_id = m.rule_id
    LEFT JOIN code_texts x ON x.kind = 'rule_operation'
        AND x.code = m.exec_op_type || ':' || m.exec_action_mask || ':' || m.exec_negation_mask
    LEFT JOIN code_texts w ON w.kind = 'rule_operation'
        AND w.code = m.op_type || ':' || coalesce(c.action_mask, m.action_mask)
                     || ':' || coalesce(c.negation_mask, m.negation_mask)
    WHERE m.rule_type = 17 AND m.enabled = 1 AND m.deleted = 0 AND m.hidden = 0
      AND lower(rtrim(m.platform_name, ' ')) = 'windows'
      AND CASE c.deleted WHEN 0 THEN true WHEN 1 THEN c.op_type <> 0 OR c.exec_op_type <> 0 END
)
WHERE lower(rtrim(execute_action, ' ')) IN ('allow', 'allow and promote')
   OR lower(rtrim(write_action, ' ')) IN ('approve', 'approve as installer', 'ignore')
