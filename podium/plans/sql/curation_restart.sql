SELECT 'host_dimension' AS table_name, COUNT(*) AS rows FROM host_dimension
UNION ALL SELECT 'enriched', COUNT(*) FROM enriched_entries
UNION ALL SELECT 'curated', COUNT(*) FROM curated_entries
UNION ALL SELECT 'deduplicated', COUNT(*) FROM deduplicated_entries
