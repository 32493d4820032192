-- uses: agent_sync_percent, host_load_averages, queue_backlog, daily_throughput, performance_history
SELECT 'agent_sync_percent' AS section, CASE WHEN starts_with(cohort, 'overall') THEN 1 ELSE 2 END AS row_no,
       'sync_percent' AS measure, sync_percent::DOUBLE AS figure
FROM agent_sync_percent
UNION ALL
SELECT 'host_load_averages', 1, * FROM host_load_averages UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'queue_backlog', 1, * FROM queue_backlog UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'daily_throughput', *
FROM (SELECT (row_number() OVER (ORDER BY day DESC))::INT AS row_no, COLUMNS(* EXCLUDE (day))::DOUBLE
    FROM daily_throughput)
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'performance_history', *
FROM (SELECT * EXCLUDE (date_created) FROM performance_history)
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (sample_no))))
WHERE measure <> 'sql_latency_ms' OR (SELECT starts_with(schema_version, '7.2.') FROM retention_settings)
