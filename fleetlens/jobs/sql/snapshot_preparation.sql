SELECT 'file_profiles' AS table_name, 'written' AS status, count(*) AS row_count FROM antibodies
UNION ALL
SELECT 'instance_states', 'written', count(*)
FROM (SELECT DISTINCT host_id, antibody_id, pathname_id, filename_id, local_state, local_flags FROM antibody_instances)
UNION ALL
SELECT 'path_texts', 'written', count(*) FROM pathnames
UNION ALL
SELECT 'name_texts', 'written', count(*) FROM filenames
