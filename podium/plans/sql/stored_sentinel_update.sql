SELECT * FROM curated_clean_entries
