-- uses: code_texts
WITH stored AS (
    SELECT map_from_entries(list((code, entry_text)) FILTER (kind = 'setting')) AS texts,
           map_from_entries(list((kind || '.' || code, try_cast(entry_text AS BIGINT)))
               FILTER (regexp_full_match(entry_text, '\s*[-+]?[0-9]+\s*'))) AS numbers
    FROM code_texts
)
SELECT TIMESTAMP '2024-01-31' AS as_of, texts['DBSchemaVersion'] AS schema_version,
       texts['ServerVersion'] AS server_version,
       numbers['task_chunk_size.DailyPruneTask'] AS chunk_size,
       numbers['setting.PurgeEventLogPeriod'] AS event_seconds, as_of - to_seconds(event_seconds) AS event_cutoff,
       CASE WHEN numbers['setting.PurgeFileInstancePeriod'] >= 0 THEN numbers['setting.PurgeFileInstancePeriod']
            ELSE coalesce(event_seconds, -1) END AS instance_seconds,
       as_of - to_seconds(instance_seconds) AS instance_cutoff,
       coalesce(numbers['setting.PurgeFileInstanceGroupPeriod'], -1) AS group_seconds,
       as_of - to_seconds(group_seconds) AS group_cutoff,
       numbers['setting.PurgeAntibodiesPeriodDays'] AS file_days, as_of - to_days(file_days) AS file_cutoff,
       numbers['setting.PurgeEventThreshold'] AS event_threshold, numbers['setting.PurgeEventTarget'] AS event_target,
       coalesce(numbers['setting.ConfigurationTrackingDeleteRetentionHours'], -1) AS deleted_host_hours,
       coalesce(numbers['setting.ConfigurationTrackingDisabledDeleteRetentionHours'], -1) AS untracked_hours
FROM stored
