-- uses: effective_rules, glob_expansions
WITH RECURSIVE entries (rule_id, entry_no, entry, rest) AS (
    SELECT rule_id, 0, NULL::VARCHAR, translate(user_names, '*?', '%_') FROM effective_rules
    UNION ALL
    SELECT rule_id, entry_no + 1, split_part(body, '|', 1), substr(body, length(split_part(body, '|', 1)) + 2)
    FROM (SELECT *, CASE WHEN starts_with(rest, '|') THEN substr(rest, 2) ELSE rest END AS body FROM entries)
    WHERE rtrim(body, ' ') <> ''
)
SELECT r.rule_id, entry_no, variant, master_rule_id, rule_name,
       CASE variant WHEN 'current' THEN f.current_pattern ELSE f.legacy_pattern END AS path_pattern,
       CASE variant WHEN 'current' THEN p.current_pattern ELSE p.legacy_pattern END AS process_pattern,
       CASE WHEN rtrim(process, ' ') = '=' AND entry_no = 1 THEN 'NT AUTHORITY\SYSTEM' ELSE entry END AS user_pattern,
       policy, date_modified, rule_rank
FROM (SELECT *, unnest(['current', 'legacy']) AS variant FROM effective_rules) r
JOIN entries e ON e.rule_id = r.rule_id AND entry_no > 0
LEFT JOIN glob_expansions f ON f.glob_text = path
LEFT JOIN glob_expansions p ON p.glob_text = CASE WHEN rtrim(process, ' ') = '=' THEN '' ELSE process END
WHERE variant = 'current' OR f.legacy_pattern <> f.current_pattern OR p.legacy_pattern <> p.current_pattern
