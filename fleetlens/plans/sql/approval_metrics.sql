-- uses: host_status, inventory_counts, unapproved_event_counts
SELECT s.*, global_approval, global_td, global_rep, global_approval - global_td - global_rep AS global_other,
       local_initialization, local_initialization - local_policy AS local_unvalidated, local_policy, local_rule,
       unapproved, total_files, coalesce(unapproved_events, 0) AS unapproved_events,
       ((((global_approval + local_initialization + local_rule) * 20000000000 + total_files) // (2 * total_files))
           * 0.0000000001)::DECIMAL(38, 10) AS whitelist_ratio,
       (((global_approval * 20000000000 + total_files) // (2 * total_files)) * 0.0000000001)::DECIMAL(38, 10)
           AS global_ratio
FROM host_status s
JOIN inventory_counts c ON c.host_id = s.host_id
LEFT JOIN unapproved_event_counts u ON u.host_id = s.host_id
WHERE s.host_id IN (SELECT host_id FROM hostmain WHERE deleted = 0)
