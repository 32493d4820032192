-- uses: best_rule_match, event_details
SELECT e.event_id, e.event_time, e.event_time::DATE AS day, hostname AS computer_name, policy_name AS policy,
       username AS user_name, subtype_text AS subtype,
       CASE WHEN w.rule_name IS NOT NULL THEN 'Rule: ' || w.rule_name
            WHEN regexp_matches(lower(path), '\\netlogon|\\sysvol\\') THEN 'Logon Script'
            WHEN starts_with(path, '\\') AND starts_with(process_name, '\\') THEN 'Remote Application'
            WHEN starts_with(path, '\\') THEN 'Remote Execution'
            WHEN path IS NOT NULL AND starts_with(process_name, '\\') THEN 'Remote Writing Local'
            ELSE 'Unapproved' END AS rule_name,
       discovered_by,
       d.* EXCLUDE (event_id) REPLACE (
           translate(publisher, e'\t\n\r', '   ') AS publisher,
           translate(company, e'\t\n\r', '   ') AS company,
           translate(product, e'\t\n\r', '   ') AS product,
           translate(program_name, e'\t\n\r', '   ') AS program_name,
           translate(root_publisher, e'\t\n\r', '   ') AS root_publisher,
           translate(root_company, e'\t\n\r', '   ') AS root_company,
           translate(root_product, e'\t\n\r', '   ') AS root_product
       ),
       coalesce(param1, '') AS param1, coalesce(param2, '') AS param2, coalesce(param3, '') AS param3,
       coalesce(w.rule_name, '') AS custom_rule_name,
       coalesce(translate(process_pattern, '%_', '*?'), '') AS custom_rule_process,
       coalesce(translate(path_pattern, '%_', '*?'), '') AS custom_rule_path,
       coalesce(translate(user_pattern, '%_', '*?'), '') AS custom_rule_user,
       coalesce(w.policy, '') AS custom_rule_policies, w.date_modified AS custom_rule_last_modified
FROM unapproved_candidates c
JOIN named_events e ON e.event_id = c.event_id
JOIN best_rule_match w ON w.event_id = c.event_id
JOIN event_details d ON d.event_id = c.event_id
WHERE coalesce(rtrim(w.rule_name, ' '), '') = '' OR NOT starts_with(path, '\\')
