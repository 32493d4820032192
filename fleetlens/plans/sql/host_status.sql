-- uses: code_texts, initialization_dates
SELECT h.host_id, display_hostname AS computer_name, connected,
       version_major || '.' || version_minor || '.' || version_point || '.' || version_build
           || CASE version_debug WHEN 1 THEN 'DEBUG' ELSE '' END AS agent_version,
       last_poll_date AS last_polled, initialized, coalesce(platform_name, 'Unknown') AS platform,
       policy_name AS policy,
       CASE WHEN synch_flags % 2 <> 0 OR refresh_flags % 2 <> 0 OR ab_cache_size < ab_queue_size OR ab_cache_size <= 0
            THEN 0
            WHEN ab_queue_size <= 0 THEN 100
            ELSE 100 - (100 * ab_queue_size + ab_cache_size // 2) // ab_cache_size END AS sync_percent,
       coalesce(s.entry_text, synch_flags || ':' || debug_flags) AS config_status
FROM hostmain h
LEFT JOIN initialization_dates i ON i.host_id = h.host_id
LEFT JOIN code_texts s ON s.kind = 'policy_status' AND s.code = synch_flags || ':' || debug_flags
