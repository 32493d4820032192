-- uses: named_events
SELECT event_id, subtype_text AS block_subtype,
       CASE WHEN contains(kind, 'allow') THEN 'Allowed'
            WHEN NOT contains(kind, 'prompt') THEN 'Blocked'
            WHEN contains(kind, 'block') THEN 'Blocked (prompt)' ELSE 'Prompted' END AS block_outcome,
       CASE WHEN starts_with(kind, 'write') THEN 'Write'
            WHEN starts_with(kind, 'process termination') THEN 'Termination' ELSE 'Execution' END AS block_category,
       process_text AS block_process_full
FROM named_events
WHERE regexp_matches(kind, '^((execution|write) (block|prompt)|process termination)|\(banned ')
