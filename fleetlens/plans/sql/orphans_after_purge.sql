-- uses: dictionary_entries, dictionary_uses, retention_settings
SELECT dictionary, entry_id, count(*) AS lost_references, max(used_at) AS last_used
FROM dictionary_entries
JOIN dictionary_uses USING (dictionary, entry_id)
GROUP BY dictionary, entry_id
HAVING bool_and(coalesce(used_at < CASE holder
    WHEN 'agent_events' THEN (SELECT event_cutoff FROM retention_settings)
    WHEN 'holder_rows.antibody_instances_deleted' THEN (SELECT instance_cutoff FROM retention_settings) END, false))
