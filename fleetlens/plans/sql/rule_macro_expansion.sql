-- uses: glob_expansions
SELECT rule_id, 'path_pattern' AS field, current_pattern, legacy_pattern
FROM custom_rules LEFT JOIN glob_expansions ON glob_text = path_pattern
UNION ALL
SELECT rule_id, 'procname', current_pattern, legacy_pattern
FROM custom_rules LEFT JOIN glob_expansions ON glob_text = procname
