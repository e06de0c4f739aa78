SELECT * FROM clean_entries WHERE Notes IS NOT NULL
