-- uses: retention_settings
-- Every row of the three tables that are pruned by age, with the time it is judged by.
SELECT 'date_deleted' AS time_name, row_date AS moment,
       row_date < (SELECT instance_cutoff FROM retention_settings) AS doomed
FROM holder_rows
WHERE source_table = 'antibody_instances_deleted'
UNION ALL
SELECT 'date_zero_file_count', date_zero_file_count,
       CASE WHEN antibody_instance_group_id = 0 OR date_zero_file_count IS NULL THEN false
            WHEN group_type <= 1 THEN true
            ELSE date_zero_file_count < (SELECT group_cutoff FROM retention_settings) END
FROM antibody_instance_groups
UNION ALL
SELECT 'date_created', date_created, date_created < (SELECT event_cutoff FROM retention_settings) FROM agent_events
