SELECT 'curated_clean' AS stage, COUNT(*) FILTER (WHERE Medal IS NULL) AS medal_nulls FROM curated_clean_entries
UNION ALL
SELECT 'clean', COUNT(*) FILTER (WHERE Medal IS NULL) FROM clean_entries
