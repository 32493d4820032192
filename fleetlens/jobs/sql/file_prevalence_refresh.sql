SELECT antibody_id, previous_counter, hosts AS usage_counter,
       CASE WHEN hosts = 0 THEN coalesce(vanished, TIMESTAMP '2024-01-31') END AS date_zero_file_count,
       CASE WHEN hosts > 0 THEN CASE WHEN vanished IS NULL THEN 'present' ELSE 'revived' END
            ELSE CASE WHEN vanished IS NULL THEN 'vanished' ELSE 'absent' END END AS transition
FROM (
    SELECT antibody_id, usage_counter AS previous_counter,
           CASE WHEN date_zero_file_count > '1900-01-01' THEN date_zero_file_count END AS vanished,
           (SELECT count(DISTINCT host_id) FROM antibody_instances i JOIN hostmain USING (host_id)
            WHERE i.antibody_id = a.antibody_id AND deleted = 0) AS hosts
    FROM antibodies a
)
