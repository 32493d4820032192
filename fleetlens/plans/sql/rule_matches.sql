-- uses: candidate_events, compiled_rule_patterns
-- Every candidate against every pattern, with "place" 1 for the winner. GLOB stands in for LIKE with classes,
-- after the characters that are special only to GLOB have been swapped for control characters on both sides.
WITH globs AS (
    SELECT *, replace(translate(lower(COLUMNS('(.*)_pattern')), '%_\*?!', e'*?\x01\x02\x03\x04'), '[^', '[!')
        AS "\1_glob"
    FROM compiled_rule_patterns
),
subjects AS (
    SELECT event_id, policy_key, translate(lower(COLUMNS('_text$')), '\*?!', e'\x01\x02\x03\x04')
    FROM (
        SELECT event_id, policy_key, concat(path, '\', name) AS path_text, process_text,
               coalesce(username, '') AS user_text
        FROM candidate_events
    )
)
SELECT event_id, g.* EXCLUDE (path_glob, process_glob, user_glob),
       row_number() OVER (
           PARTITION BY event_id
           ORDER BY rule_rank NULLS FIRST, lower(rtrim(process_pattern, ' ')), lower(rtrim(path_pattern, ' ')),
                    lower(rtrim(rule_name, ' ')) NULLS FIRST, lower(rtrim(user_pattern, ' ')),
                    lower(rtrim(policy, ' ')),
                    date_modified NULLS FIRST, rule_id, entry_no, variant
       ) AS place
FROM subjects
JOIN globs g ON path_text GLOB path_glob AND process_text GLOB process_glob AND user_text GLOB user_glob
    AND lower(rtrim(policy, ' ')) IN ('all policies', policy_key)
