SELECT measure, Sex, FLOOR(value / 5.0) * 5.0 AS bin_start, COUNT(*) AS count
FROM (
  SELECT 'Age' AS measure, CAST(Age AS DOUBLE) AS value, Sex FROM clean_entries
  UNION ALL SELECT 'Height', CAST(Height AS DOUBLE), Sex FROM clean_entries
  UNION ALL SELECT 'Weight', Weight, Sex FROM clean_entries
)
WHERE value IS NOT NULL
GROUP BY ALL
