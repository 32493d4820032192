-- uses: code_texts
SELECT a.*, lower(rtrim(a.simple_state, ' ')) AS state_key, lower(rtrim(a.state_source, ' ')) AS source_key,
       f.entry_text AS flag_text, p.publisher_name, p.trust_level, p.simple_state AS signer_state,
       lower(rtrim(p.simple_state, ' ')) AS signer_key, lower(rtrim(p.console_state, ' ')) AS console_key
FROM antibodies a
LEFT JOIN publishers p ON p.publisher_id = a.publisher_id
LEFT JOIN code_texts f ON f.kind = 'file_flags' AND f.code = (a.flags | a.gen_flags)::VARCHAR
