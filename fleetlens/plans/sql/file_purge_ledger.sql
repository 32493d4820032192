-- uses: file_holds
SELECT day, files_created, count(*) FILTER (is_past_cutoff) AS past_cutoff,
       count(*) FILTER (is_past_cutoff AND by_rules + by_groups + by_snapshots + by_installs = 0) AS purgeable,
       coalesce(sum(by_rules) FILTER (is_dated), 0)::BIGINT AS file_rules,
       coalesce(sum(by_groups) FILTER (is_dated), 0)::BIGINT AS ab_groups,
       coalesce(sum(by_installs) FILTER (is_dated), 0)::BIGINT AS ab_instance_groups,
       coalesce(sum(by_snapshots) FILTER (is_dated), 0)::BIGINT AS ab_instances_snapshots, 0::BIGINT AS totals
FROM (SELECT created AS day, count(*) AS files_created FROM file_holds GROUP BY created)
LEFT JOIN file_holds ON vanished = day
GROUP BY day, files_created
