-- uses: enforcement_events, signed_files
SELECT e.event_id,
       CASE WHEN regexp_matches(lower(path), '\\netlogon|\\sysvol\\') THEN 'Logon Script'
            WHEN starts_with(path, '\\') AND starts_with(process_path, '\\') THEN 'Remote Application'
            WHEN starts_with(path, '\\') THEN 'Remote Execution'
            WHEN path IS NOT NULL AND starts_with(process_path, '\\') THEN 'Remote Writing Local'
            WHEN rtrim(f.state_source, ' ') <> '' THEN 'Approved: ' || f.state_source
            WHEN f.signer_key = 'approved' THEN 'Approved Publisher: ' || f.publisher_name
            WHEN r.signer_key = 'approved' AND r.flag_text ILIKE 'installer%'
                THEN 'Approved Publisher: ' || r.publisher_name
            WHEN p.signer_key = 'approved' AND p.flag_text ILIKE 'installer%'
                THEN 'Approved Publisher: ' || p.publisher_name
            ELSE 'Unapproved' END AS cause
FROM named_events e
LEFT JOIN signed_files f ON f.antibody_id = e.antibody_id
LEFT JOIN signed_files r ON r.antibody_id = e.root_antibody_id
LEFT JOIN signed_files p ON p.antibody_id = e.process_antibody_id
WHERE e.event_id IN (SELECT event_id FROM enforcement_events)
