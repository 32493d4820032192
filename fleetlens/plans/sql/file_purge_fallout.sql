-- uses: file_holds
SELECT table_name, column_name, count(*) AS row_count, count(DISTINCT file_id) AS file_count
FROM (
    SELECT 'agent_events' AS table_name, COLUMNS('antibody_id$') FROM agent_events
    UNION ALL BY NAME SELECT 'antibody_instances' AS table_name, antibody_id FROM antibody_instances
    UNION ALL BY NAME SELECT source_table AS table_name, antibody_id FROM holder_rows
)
UNPIVOT (file_id FOR column_name IN (COLUMNS('antibody_id$')))
WHERE file_id IN (
    SELECT antibody_id FROM file_holds WHERE is_past_cutoff AND by_rules + by_groups + by_snapshots + by_installs = 0
)
GROUP BY ALL
