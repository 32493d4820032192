-- uses: retention_settings
SELECT (row_number() OVER (
           ORDER BY date_created DESC NULLS LAST, file_rate_m NULLS FIRST, projected_file_rate_m NULLS FIRST,
                    backlog_rate_m NULLS FIRST, projected_backlog_rate_m NULLS FIRST, ab_backlog_m NULLS FIRST,
                    ab_rows_m NULLS FIRST, sql_latency_ms NULLS FIRST
       ))::INT AS sample_no,
       * REPLACE (
           CASE WHEN (SELECT starts_with(schema_version, '7.2.') FROM retention_settings)
                THEN sql_latency_ms END AS sql_latency_ms
       )
FROM (SELECT unnest(performance), execution_time AS date_created FROM task_executions WHERE performance IS NOT NULL)
QUALIFY sample_no <= 21
