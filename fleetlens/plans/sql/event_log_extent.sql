-- uses: retention_settings
SELECT row_count, min_event_id, max_event_id, event_threshold AS threshold, event_target AS "percent",
       event_threshold * (100 - event_target) // 100 AS new_size, max_event_id - new_size AS boundary_event_id,
       coalesce(event_threshold <> 0 AND event_target BETWEEN 1 AND 100 AND row_count > event_threshold, false)
           AS is_too_large
FROM (SELECT count(*) AS row_count, min(event_id) AS min_event_id, max(event_id) AS max_event_id FROM agent_events)
POSITIONAL JOIN retention_settings
