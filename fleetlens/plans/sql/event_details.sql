-- uses: named_events, file_profiles
SELECT e.event_id, coalesce(process_name, '') AS process_short,
       regexp_replace(process_text, '[\t\n\r]', '', 'g') AS process_full,
       regexp_replace(path, '[\t\n\r]', '', 'g') AS file_path,
       regexp_replace(name, '[\t\n\r]', '', 'g') AS file_name_short,
       CASE WHEN path IS NOT NULL AND rtrim(name, ' ') <> ''
            THEN regexp_replace(path || separator || name, '[\t\n\r]', '', 'g') ELSE '' END AS file_name_full,
       f.file_prevalence, f.file_state, f.file_state_reason, f.file_first_execution,
       CASE WHEN coalesce(i.local_flags, 0) = 0 THEN '' WHEN i.local_flags & 16384 = 0 THEN 'No'
            ELSE 'Yes' END AS executed,
       CASE WHEN i.local_state <> 0 THEN coalesce(s.entry_text, i.local_state::VARCHAR)
            ELSE 'Deleted' END AS local_state,
       coalesce(f.file_trust, -1) AS file_trust, f.file_flags, f.publisher,
       coalesce(f.publisher_state, 'Unapproved') AS publisher_state, coalesce(f.publisher_trust, '') AS publisher_trust,
       f.company, f.product, f.program_name, f.file_hash,
       o.file_hash AS root_hash, o.publisher AS root_publisher,
       coalesce(o.publisher_state, 'Unapproved') AS root_publisher_state,
       coalesce(o.publisher_trust, '') AS root_publisher_trust,
       o.company AS root_company, o.product AS root_product,
       coalesce(o.file_trust, -1) AS root_trust, o.file_flags AS root_file_flags
FROM (
    SELECT *, CASE WHEN process_antibody_id IN (SELECT antibody_id FROM antibodies WHERE rtrim(file_hash, ' ') <> '')
                   THEN process_antibody_id ELSE root_antibody_id END AS origin_id
    FROM named_events
) e
LEFT JOIN antibody_instances i USING (host_id, antibody_id, pathname_id, filename_id)
LEFT JOIN code_texts s ON s.kind = 'local_state' AND s.code = i.local_state::VARCHAR
LEFT JOIN file_profiles f ON f.antibody_id = e.antibody_id
LEFT JOIN file_profiles o ON o.antibody_id = e.origin_id
