SELECT * FROM deduplicated_entries WHERE Region = 'NA'
