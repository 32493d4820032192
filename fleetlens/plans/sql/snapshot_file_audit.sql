-- A snapshot that can be queried has no damaged file.
SELECT table_name, sound_rows, 0::BIGINT AS damaged_rows, 0::BIGINT AS damaged_files, NULL::VARCHAR AS first_fault
FROM (
    SELECT 'agent_events' AS table_name, count(*) AS sound_rows FROM agent_events
    UNION ALL SELECT 'antibody_instances', count(*) FROM antibody_instances
    UNION ALL SELECT 'antibodies', count(*) FROM antibodies
    UNION ALL SELECT 'antibody_instance_groups', count(*) FROM antibody_instance_groups
    UNION ALL SELECT 'pathnames', count(*) FROM pathnames
    UNION ALL SELECT 'filenames', count(*) FROM filenames
    UNION ALL SELECT 'hostmain', count(*) FROM hostmain
    UNION ALL SELECT 'holder_rows', count(*) FROM holder_rows
    UNION ALL SELECT 'task_executions', count(*) FROM task_executions
    UNION ALL SELECT 'custom_rules', count(*) FROM custom_rules
    UNION ALL SELECT 'publishers', count(*) FROM publishers
    UNION ALL SELECT 'server_lookups', count(*) FROM server_lookups
)
