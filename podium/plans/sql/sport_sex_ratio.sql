SELECT Sport, male_count, female_count,
       CASE WHEN male_count = 0 THEN NULL ELSE CAST(female_count AS DOUBLE) / male_count END AS female_male_ratio,
       CASE WHEN female_count = 0 THEN NULL ELSE CAST(male_count AS DOUBLE) / female_count END AS male_female_ratio
FROM (
  SELECT Sport,
         COUNT(*) FILTER (WHERE Sex = 'M') AS male_count,
         COUNT(*) FILTER (WHERE Sex = 'F') AS female_count
  FROM (SELECT DISTINCT ID, Name, Sex, Sport FROM clean_entries)
  GROUP BY Sport
)
