-- uses: signed_files
WITH per_host AS (
    SELECT h.host_id, policy_name, platform_name,
           lower(rtrim(policy_name, ' ')) AS policy_key, lower(rtrim(platform_name, ' ')) AS platform_key,
           count(*) AS files, count(*) FILTER (state_key = 'approved') AS approved,
           count(*) FILTER (state_key = 'approved' OR (state_key IS NOT NULL AND local_state IN (1, 4, 7, 8, 11, 12)))
               AS covered
    FROM hostmain h
    JOIN antibody_instances i ON i.host_id = h.host_id
    LEFT JOIN signed_files f ON f.antibody_id = i.antibody_id
    WHERE deleted = 0
    GROUP BY ALL
)
SELECT CASE grouping(policy_key, platform_key) WHEN 0 THEN 'platform' WHEN 1 THEN 'policy' ELSE 'fleet' END AS level,
       CASE WHEN grouping(policy_key) = 0 THEN min(policy_name) END AS policy,
       CASE WHEN grouping(platform_key) = 0 THEN min(platform_name) END AS platform,
       count(*) AS host_count, sum(files)::BIGINT AS total_files, sum(approved)::BIGINT AS global_files,
       sum(covered)::BIGINT AS covered_files, sum(covered) / sum(files) AS coverage,
       median(covered / files) AS median_host_coverage, min(covered / files) AS min_host_coverage
FROM per_host
GROUP BY ROLLUP (policy_key, platform_key)
HAVING count(*) > 0
