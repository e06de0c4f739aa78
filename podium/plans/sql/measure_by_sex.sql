SELECT 'Age' AS measure, CAST(Age AS DOUBLE) AS value, Sex FROM clean_entries
UNION ALL
SELECT 'Height', CAST(Height AS DOUBLE), Sex FROM clean_entries
UNION ALL
SELECT 'Weight', CAST(Weight AS DOUBLE), Sex FROM clean_entries
