SELECT DISTINCT * FROM curated_entries
