SELECT col_name, n AS count, mean, CASE WHEN n > 1 THEN sd END AS stddev, lo AS min, hi AS max
FROM (
  SELECT 'ID' AS col_name, COUNT(ID) AS n, AVG(CAST(ID AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(ID AS DOUBLE)) AS sd,
         CAST(MIN(ID) AS DOUBLE) AS lo, CAST(MAX(ID) AS DOUBLE) AS hi FROM clean_entries
  UNION ALL
  SELECT 'Age', COUNT(Age), AVG(CAST(Age AS DOUBLE)), STDDEV_SAMP(CAST(Age AS DOUBLE)),
         CAST(MIN(Age) AS DOUBLE), CAST(MAX(Age) AS DOUBLE) FROM clean_entries
  UNION ALL
  SELECT 'Height', COUNT(Height), AVG(CAST(Height AS DOUBLE)), STDDEV_SAMP(CAST(Height AS DOUBLE)),
         CAST(MIN(Height) AS DOUBLE), CAST(MAX(Height) AS DOUBLE) FROM clean_entries
  UNION ALL
  SELECT 'Weight', COUNT(Weight), AVG(Weight), STDDEV_SAMP(Weight), MIN(Weight), MAX(Weight) FROM clean_entries
  UNION ALL
  SELECT 'Year', COUNT(Year), AVG(CAST(Year AS DOUBLE)), STDDEV_SAMP(CAST(Year AS DOUBLE)),
         CAST(MIN(Year) AS DOUBLE), CAST(MAX(Year) AS DOUBLE) FROM clean_entries
)
