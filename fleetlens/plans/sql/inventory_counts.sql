-- uses: signed_files
SELECT host_id, count(*) AS total_files,
       count(*) FILTER (state_key = 'approved') AS global_approval,
       count(*) FILTER (state_key = 'approved' AND source_key = 'trusted directory') AS global_td,
       count(*) FILTER (state_key = 'approved' AND source_key = 'reputation') AS global_rep,
       count(*) FILTER (is_local AND group_type = 0) AS local_initialization,
       count(*) FILTER (is_local AND group_type IS DISTINCT FROM 0) AS local_rule,
       count(*) FILTER (is_local AND group_type = 0 AND (threat = 0 OR trust > 0.5 OR console_key = 'approved'))
           AS local_policy,
       count(*) FILTER (local_state NOT IN (1, 4, 7, 8, 11, 12)) AS unapproved
FROM (
    SELECT i.host_id, local_state, group_type, state_key, source_key, console_key, threat, trust,
           local_state IN (1, 4, 7, 8, 11, 12) AND state_key <> 'approved' AS is_local
    FROM antibody_instances i
    LEFT JOIN signed_files f ON f.antibody_id = i.antibody_id
    LEFT JOIN antibody_instance_groups g USING (antibody_instance_group_id)
)
GROUP BY host_id
