SELECT antibody_instance_group_id, instance_rows,
       CASE WHEN instance_rows = 0 THEN coalesce(emptied, TIMESTAMP '2024-01-31')
            ELSE emptied END AS date_zero_file_count,
       instance_rows = 0 AND emptied IS NULL AS marked
FROM (
    SELECT antibody_instance_group_id, date_zero_file_count AS emptied,
           (SELECT count(*) FROM antibody_instances i WHERE i.antibody_instance_group_id = g.antibody_instance_group_id)
               AS instance_rows
    FROM antibody_instance_groups g
)
