SELECT host_id, min(date_created) AS initialized
FROM antibody_instance_groups
WHERE antibody_id = 0 AND (group_type = 0 OR group_type IS NULL)
GROUP BY host_id
