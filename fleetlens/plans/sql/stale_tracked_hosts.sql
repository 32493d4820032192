-- uses: retention_settings
WITH cutoffs AS (
    SELECT CASE WHEN untracked_hours >= 0 THEN as_of - to_hours(untracked_hours) END AS untracked,
           CASE WHEN deleted_host_hours >= 0 THEN as_of - to_hours(deleted_host_hours) END AS removed
    FROM retention_settings
),
judged AS (
    SELECT host_id,
           (date_tracking_disabled < (SELECT untracked FROM cutoffs)) IS TRUE AS by_policy,
           (deleted = 1 AND coalesce(delete_date, '-infinity') < (SELECT removed FROM cutoffs)) IS TRUE AS by_deletion,
           (upgrade_state & 8 <> 0 AND coalesce(uninstall_date, '-infinity') < (SELECT removed FROM cutoffs)) IS TRUE
               AS by_uninstall,
           (SELECT count(*) FROM antibody_instances i WHERE i.host_id = h.host_id) AS instance_rows
    FROM hostmain h
)
SELECT * FROM judged WHERE (by_policy OR by_deletion OR by_uninstall) AND instance_rows > 0
