-- uses: retention_settings
SELECT a.antibody_id, creation_date::DATE AS created, date_zero_file_count::DATE AS vanished,
       date_zero_file_count > '1900-01-01' AS is_dated,
       date_zero_file_count < (SELECT file_cutoff FROM retention_settings) AS is_past_cutoff,
       count(h.antibody_id) FILTER (source_table = 'file_rules') AS by_rules,
       count(h.antibody_id) FILTER (source_table = 'antibody_groups') AS by_groups,
       count(h.antibody_id) FILTER (source_table = 'antibody_instances_snapshots') AS by_snapshots,
       (SELECT count(*) FROM antibody_instance_groups g WHERE g.antibody_id = a.antibody_id) AS by_installs
FROM antibodies a
LEFT JOIN holder_rows h ON h.antibody_id = a.antibody_id
GROUP BY a.antibody_id, creation_date, date_zero_file_count
