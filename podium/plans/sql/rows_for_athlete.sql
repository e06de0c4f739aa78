SELECT * FROM curated_entries WHERE ID = 704
