SELECT 'host_countries' AS table_name, COUNT(*) AS row_count, NULL::BIGINT AS medal_count, NULL::BIGINT AS region_count FROM host_dimension
UNION ALL SELECT 'joinedData', COUNT(*), COUNT(Medal), COUNT(region) FROM enriched_entries
UNION ALL SELECT 'final_joined', COUNT(*), COUNT(Medal), COUNT(Region) FROM curated_clean_entries
UNION ALL SELECT 'final_joined_distinct', COUNT(*), COUNT(Medal), COUNT(Region) FROM clean_entries
