-- uses: code_texts
-- Events with the texts behind their ids. "kind" is the subtype text in lower case.
SELECT e.*, s.entry_text AS subtype_text, lower(s.entry_text) AS kind,
       p.pathname_ci AS path, n.filename_ci AS name, pp.pathname_ci AS process_path, pn.filename_ci AS process_name,
       h.hostname, h.policy_name, lower(rtrim(h.policy_name, ' ')) AS policy_key,
       CASE WHEN coalesce(h.platform_code, 1) = 1 THEN '\' ELSE '/' END AS separator,
       CASE WHEN pp.pathname_ci IS NOT NULL AND rtrim(pn.filename_ci, ' ') <> ''
            THEN pp.pathname_ci || separator || pn.filename_ci ELSE '' END AS process_text
FROM agent_events e
LEFT JOIN code_texts s ON s.kind = 'event_subtype' AND s.code = e.subtype::VARCHAR
LEFT JOIN hostmain h ON h.host_id = e.host_id
LEFT JOIN pathnames p ON p.pathname_id = e.pathname_id
LEFT JOIN filenames n ON n.filename_id = e.filename_id
LEFT JOIN pathnames pp ON pp.pathname_id = e.process_pathname_id
LEFT JOIN filenames pn ON pn.filename_id = e.process_filename_id
