SELECT kind, code, entry_text FROM server_lookups WHERE locale_id = 1033
