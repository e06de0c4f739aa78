SELECT 'athlete_events' AS table_name, COUNT(*) AS row_count FROM athlete_events
UNION ALL SELECT 'noc_regions', COUNT(*) FROM noc_regions
UNION ALL SELECT 'host_cities', COUNT(*) FROM host_cities
UNION ALL SELECT 'host_dimension', COUNT(*) FROM host_dimension
UNION ALL SELECT 'enriched', COUNT(*) FROM enriched_entries
UNION ALL SELECT 'curated', COUNT(*) FROM curated_entries
UNION ALL SELECT 'deduplicated', COUNT(*) FROM deduplicated_entries
UNION ALL SELECT 'clean', COUNT(*) FROM clean_entries
