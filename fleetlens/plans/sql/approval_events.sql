-- uses: rule_approval_events, event_details
SELECT e.event_id, event_time, event_time::DATE AS day, hostname AS computer_name, policy_name AS policy,
       username AS user_name, subtype_text AS subtype, rule_name, d.* EXCLUDE (event_id),
       coalesce(param3, '') AS command_line
FROM rule_approval_events e
JOIN event_details d ON d.event_id = e.event_id
WHERE rtrim(kind, ' ') = 'file approved (custom rule)' AND event_time > '2024-01-17'
  AND lower(rtrim(own_rule_name, ' ')) IS DISTINCT FROM 'approve writes from trusted processes'
