-- uses: orphan_entries, code_texts
WITH sizes AS (
    SELECT kind, code, try_cast(entry_text AS BIGINT) AS kb
    FROM code_texts WHERE regexp_full_match(entry_text, '\s*[-+]?[0-9]+\s*')
),
measured AS (
    SELECT table_name,
           (SELECT count(*) FROM dictionary_entries WHERE dictionary = table_name) AS rows_count,
           (SELECT kb FROM sizes WHERE kind = 'total_kb' AND code = table_name) AS total_kb,
           (SELECT kb FROM sizes WHERE kind = 'used_kb' AND code = table_name) AS used_kb,
           (SELECT count(*) FROM orphan_entries WHERE dictionary = table_name) AS orphaned_rows
    FROM (SELECT unnest(['pathnames', 'filenames']) AS table_name)
)
SELECT table_name, rows_count, total_kb, used_kb, total_kb - used_kb AS unused_kb, orphaned_rows,
       (millionths * 0.000001)::DECIMAL(9, 6) AS orphaned_share, used_kb * millionths // 1000000 AS orphaned_kb,
       used_kb - orphaned_kb AS non_orphaned_kb
FROM (SELECT *, (orphaned_rows * 2000000 + rows_count) // nullif(2 * rows_count, 0) AS millionths FROM measured)
