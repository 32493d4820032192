-- uses: retention_settings, stale_tracked_hosts
WITH after_1 AS (
    SELECT h.* FROM holder_rows h, retention_settings
    WHERE (source_table = 'antibody_instances_deleted' AND row_date < instance_cutoff) IS NOT TRUE
), after_2 AS (
    SELECT g.*, date_zero_file_count IS NULL AND NOT EXISTS (
        FROM antibody_instances i WHERE i.antibody_instance_group_id = g.antibody_instance_group_id) AS marked
    FROM antibody_instance_groups g
), after_3 AS (
    SELECT g.* FROM after_2 g, retention_settings
    WHERE (antibody_instance_group_id <> 0 AND (marked OR date_zero_file_count IS NOT NULL)
           AND (group_type <= 1 OR if(marked, as_of, date_zero_file_count) < group_cutoff)) IS NOT TRUE
), purged AS (
    SELECT antibody_id FROM antibodies, retention_settings WHERE date_zero_file_count < file_cutoff
    EXCEPT SELECT antibody_id FROM after_3
    EXCEPT SELECT antibody_id FROM after_1
           WHERE source_table IN ('file_rules', 'antibody_groups', 'antibody_instances_snapshots')
), after_4 AS (
    FROM antibodies ANTI JOIN purged USING (antibody_id)
), after_5 AS (
    FROM after_1
    WHERE (source_table IN ('antibody_instances_deleted', 'alert_event_data') AND antibody_id IN (FROM purged))
          IS NOT TRUE
), after_6 AS (
    SELECT e.* FROM agent_events e, retention_settings WHERE (date_created < event_cutoff) IS NOT TRUE
), after_7 AS (
    SELECT e.* FROM after_6 e, retention_settings, (SELECT count(*) AS size, max(event_id) AS newest FROM after_6)
    WHERE (event_threshold <> 0 AND event_target BETWEEN 1 AND 100 AND size > event_threshold
           AND event_id < newest - event_threshold * (100 - event_target) // 100) IS NOT TRUE
), after_8 AS (
    FROM after_5
    WHERE (source_table IN ('event_rule_events', 'alert_event_data')
           AND event_id < (SELECT min(event_id) FROM after_7, retention_settings WHERE date_created > event_cutoff))
          IS NOT TRUE
), after_9 AS (
    FROM antibody_instances ANTI JOIN stale_tracked_hosts USING (host_id)
), uses AS (
    SELECT pathname_id, filename_id FROM after_3
    UNION SELECT pathname_id, filename_id FROM after_4
    UNION SELECT pathname_id, filename_id FROM after_7
    UNION SELECT process_pathname_id, process_filename_id FROM after_7
    UNION SELECT pathname_id, filename_id FROM after_8
    UNION SELECT other_pathname_id, other_filename_id FROM after_8
    UNION SELECT pathname_id, filename_id FROM after_9
)
SELECT step_no, table_name, rows_before,
       if(step_no = 2, (SELECT count(*) FROM after_2 WHERE marked), rows_before - rows_after) AS changed_rows,
       rows_after
FROM (VALUES
    (1, 'holder_rows', (SELECT count(*) FROM holder_rows), (SELECT count(*) FROM after_1)),
    (2, 'antibody_instance_groups', (SELECT count(*) FROM after_2), (SELECT count(*) FROM after_2)),
    (3, 'antibody_instance_groups', (SELECT count(*) FROM after_2), (SELECT count(*) FROM after_3)),
    (4, 'antibodies', (SELECT count(*) FROM antibodies), (SELECT count(*) FROM after_4)),
    (5, 'holder_rows', (SELECT count(*) FROM after_1), (SELECT count(*) FROM after_5)),
    (6, 'agent_events', (SELECT count(*) FROM agent_events), (SELECT count(*) FROM after_6)),
    (7, 'agent_events', (SELECT count(*) FROM after_6), (SELECT count(*) FROM after_7)),
    (8, 'holder_rows', (SELECT count(*) FROM after_5), (SELECT count(*) FROM after_8)),
    (9, 'antibody_instances', (SELECT count(*) FROM antibody_instances), (SELECT count(*) FROM after_9)),
    (10, 'pathnames', (SELECT count(*) FROM pathnames),
         (SELECT count(*) FROM pathnames SEMI JOIN uses USING (pathname_id))),
    (11, 'filenames', (SELECT count(*) FROM filenames),
         (SELECT count(*) FROM filenames SEMI JOIN uses USING (filename_id)))
) steps(step_no, table_name, rows_before, rows_after)
