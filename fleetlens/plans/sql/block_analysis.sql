-- uses: block_causes, file_profiles
WITH described AS (
    SELECT event_time::DATE AS day, hostname AS computer_name, policy_name AS policy, username AS user_name,
           block_subtype, block_outcome, block_category, block_process_full, cause AS rule_name,
           coalesce(path, '') AS file_path, coalesce(name, '') AS file_name_short, coalesce(file_hash, '') AS file_hash,
           coalesce(file_state, '') AS file_state, coalesce(file_trust, -1) AS file_trust,
           coalesce(file_flags, '') AS file_flags, coalesce(publisher, '') AS publisher,
           coalesce(publisher_state, 'Unapproved') AS publisher_state, coalesce(publisher_trust, '') AS publisher_trust
    FROM named_events
    JOIN enforcement_events USING (event_id)
    JOIN block_causes USING (event_id)
    LEFT JOIN file_profiles USING (antibody_id)
    WHERE event_time >= '2024-01-17' AND event_time < '2024-01-31' AND block_outcome <> 'Allowed'
),
keyed AS (
    SELECT *, [lower(rtrim(cell, ' ')) FOR cell IN list_value(UNPACK(COLUMNS(*)::VARCHAR))] AS description
    FROM described
)
SELECT min(COLUMNS(* EXCLUDE (description))), count(*) AS event_count FROM keyed GROUP BY description
