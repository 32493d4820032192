SELECT 'pathnames' AS dictionary, pathname_id AS entry_id, pathname_ci AS entry_text FROM pathnames
UNION ALL
SELECT 'filenames', filename_id, filename_ci FROM filenames
