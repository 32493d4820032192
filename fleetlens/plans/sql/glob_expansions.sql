-- The current and the legacy pattern for every glob that some rule has, and for the empty one.
WITH folders (macro_name, folder, legacy_folder) AS (VALUES
    ('<windows>', 'c:\windows', NULL),
    ('<system>', 'c:\windows\system32', NULL),
    ('<systemx86>', 'c:\windows\syswow64', NULL),
    ('<ProgramFiles>', 'c:\program files', NULL),
    ('<ProgramFilesx86>', 'c:\program files (x86)', NULL),
    ('<CommonAppData>', 'c:\programdata', 'c:\documents and settings\all users\application data'),
    ('<Profile>', 'c:\users\%', 'c:\documents and settings\%'),
    ('<AppData>', 'c:\users\%\appdata\roaming', 'c:\documents and settings\%\application data'),
    ('<LocalAppData>', 'c:\users\%\appdata\local', 'c:\documents and settings\%\local settings\application data'),
    ('<InternetCache>', 'c:\users\%\appdata\local\microsoft\windows\temporary internet files',
        'c:\documents and settings\%\local settings\temporary internet files')
),
globs AS (
    SELECT glob_text, translate(glob_text, '*?', '%_') || CASE WHEN ends_with(glob_text, '\') THEN '%'
         ELSE '' END AS opened
    FROM (SELECT path_pattern AS glob_text FROM custom_rules UNION SELECT procname FROM custom_rules UNION SELECT '')
),
placed AS (
    SELECT glob_text,
           CASE WHEN starts_with(opened, '\\') THEN opened
                WHEN starts_with(opened, '\') THEN replace('%' || opened, '\\', '\')
                WHEN macro_name IS NULL THEN replace(opened, '\\', '\')
                ELSE replace(regexp_replace(opened, macro_name, replace(folder || '\', '\', '\\'), 'gi'), '\\', '\')
           END AS modern,
           replace(regexp_replace(opened, macro_name, replace(legacy_folder || '\', '\', '\\'), 'gi'), '\\', '\')
               AS older
    FROM globs
    LEFT JOIN folders ON starts_with(lower(opened), lower(macro_name))
)
SELECT glob_text,
       replace(CASE WHEN contains(modern, '\') THEN modern ELSE '%' || modern END, '%%', '%') AS current_pattern,
       coalesce(older, current_pattern) AS legacy_pattern
FROM placed
