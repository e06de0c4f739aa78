SELECT * FROM clean_entries
