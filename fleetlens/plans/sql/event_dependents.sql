-- uses: retention_settings
SELECT source_table, event_id,
       (SELECT min(event_id) FROM agent_events WHERE date_created > (SELECT event_cutoff FROM retention_settings))
           AS boundary_event_id
FROM holder_rows
WHERE source_table IN ('event_rule_events', 'alert_event_data')
