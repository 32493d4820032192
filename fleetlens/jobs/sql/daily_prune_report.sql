-- uses: prune_verdicts, file_holds, event_log_extent, event_dependents, stale_tracked_hosts
WITH verdicts AS (
    SELECT CASE time_name WHEN 'date_deleted' THEN 'antibody_instances_deleted' WHEN 'date_created' THEN 'events_by_age'
                          ELSE 'antibody_instance_groups' END AS scope, doomed
    FROM prune_verdicts
    UNION ALL SELECT 'antibodies', is_past_cutoff AND by_rules + by_groups + by_snapshots + by_installs = 0
        FROM file_holds
    UNION ALL SELECT 'events_by_size', event_id < (SELECT boundary_event_id FROM event_log_extent WHERE is_too_large)
        FROM agent_events
    UNION ALL SELECT source_table, event_id < boundary_event_id FROM event_dependents
    UNION ALL SELECT 'tracked_hosts', host_id IN (SELECT host_id FROM stale_tracked_hosts) FROM hostmain
),
scopes AS (
    SELECT unnest([
        'antibody_instances_deleted', 'antibody_instance_groups', 'antibodies', 'events_by_age', 'events_by_size',
        'event_rule_events', 'alert_event_data', 'tracked_hosts'
    ]) AS scope
)
SELECT s.scope, count(v.scope) AS total_rows, count(*) FILTER (doomed) AS delete_rows,
       total_rows - delete_rows AS keep_rows
FROM scopes s
LEFT JOIN verdicts v ON v.scope = s.scope
GROUP BY s.scope
