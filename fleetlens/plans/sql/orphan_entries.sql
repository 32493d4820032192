-- uses: dictionary_entries, dictionary_uses
SELECT * FROM dictionary_entries ANTI JOIN dictionary_uses USING (dictionary, entry_id)
