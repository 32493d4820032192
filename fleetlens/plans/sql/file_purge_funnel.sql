-- uses: file_holds
SELECT unnest(['Total row count', '0 prev count', '0 prev count that meet the criterion']) AS label,
       unnest([
           count(*),
           count(*) FILTER (is_dated),
           count(*) FILTER (is_past_cutoff AND by_rules + by_groups + by_snapshots + by_installs = 0)
       ]) AS file_count
FROM file_holds
