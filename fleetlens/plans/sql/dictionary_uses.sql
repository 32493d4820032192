-- One row for every id in any column that points into a dictionary.
SELECT holder, used_at, regexp_extract(column_name, 'pathname|filename') || 's' AS dictionary, entry_id
FROM (
    SELECT 'agent_events' AS holder, date_created AS used_at, COLUMNS('name_id$') FROM agent_events
    UNION ALL BY NAME SELECT 'antibodies' AS holder, COLUMNS('name_id$') FROM antibodies
    UNION ALL BY NAME SELECT 'antibody_instances' AS holder, COLUMNS('name_id$') FROM antibody_instances
    UNION ALL BY NAME SELECT 'antibody_instance_groups' AS holder, COLUMNS('name_id$') FROM antibody_instance_groups
    UNION ALL BY NAME SELECT 'holder_rows.' || source_table AS holder, row_date AS used_at, COLUMNS('name_id$')
        FROM holder_rows
)
UNPIVOT (entry_id FOR column_name IN (COLUMNS('name_id$')))
