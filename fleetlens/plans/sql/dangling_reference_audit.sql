WITH audited AS (
    SELECT 'agent_events' AS table_name, unnest([
        'host_id', 'rule_id', 'antibody_id', 'pathname_id', 'filename_id', 'root_antibody_id',
        'process_antibody_id', 'process_pathname_id', 'process_filename_id'
    ]) AS column_name
    UNION ALL
    SELECT 'antibody_instances',
           unnest(['host_id', 'antibody_id', 'pathname_id', 'filename_id', 'antibody_instance_group_id'])
    UNION ALL
    SELECT 'antibodies', unnest(['publisher_id', 'pathname_id', 'filename_id'])
    UNION ALL
    SELECT 'antibody_instance_groups', unnest(['host_id', 'antibody_id', 'pathname_id', 'filename_id'])
    UNION ALL
    SELECT 'holder_rows', unnest([
        'host_id', 'antibody_id', 'event_id', 'pathname_id', 'filename_id', 'other_pathname_id', 'other_filename_id'
    ])
),
cells AS (
    SELECT 'agent_events' AS table_name, *
    FROM (SELECT COLUMNS('_id$') FROM (SELECT * EXCLUDE (event_id) FROM agent_events))
        UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'antibody_instances', * FROM (SELECT COLUMNS('_id$') FROM antibody_instances)
        UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'antibodies', * FROM (SELECT publisher_id, pathname_id, filename_id FROM antibodies)
        UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'antibody_instance_groups', *
    FROM (SELECT host_id, antibody_id, pathname_id, filename_id FROM antibody_instance_groups)
        UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'holder_rows', * FROM (SELECT COLUMNS('_id$') FROM holder_rows)
        UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS(*)))
),
known AS (
    SELECT 'host_id' AS key_name, host_id AS id FROM hostmain
    UNION ALL SELECT 'antibody_id', antibody_id FROM antibodies
    UNION ALL SELECT 'pathname_id', pathname_id FROM pathnames
    UNION ALL SELECT 'filename_id', filename_id FROM filenames
    UNION ALL SELECT 'antibody_instance_group_id', antibody_instance_group_id FROM antibody_instance_groups
    UNION ALL SELECT 'rule_id', rule_id FROM custom_rules
    UNION ALL SELECT 'publisher_id', publisher_id FROM publishers
    UNION ALL SELECT 'event_id', event_id FROM agent_events
)
SELECT a.table_name, a.column_name,
       count(c.column_name) FILTER (c.id IS NULL) AS null_rows,
       count(*) FILTER (c.id = 0) AS zero_rows,
       count(*) FILTER (c.id <> 0 AND k.id IS NOT NULL) AS matched_rows,
       count(*) FILTER (c.id <> 0 AND k.id IS NULL) AS dangling_rows,
       count(DISTINCT c.id) FILTER (c.id <> 0 AND k.id IS NULL) AS dangling_ids
FROM audited a
LEFT JOIN cells c ON c.table_name = a.table_name AND c.column_name = a.column_name
LEFT JOIN known k ON k.id = c.id AND ends_with(c.column_name, k.key_name)
GROUP BY ALL
