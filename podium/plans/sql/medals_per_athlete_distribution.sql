SELECT Sex, Season, medals, COUNT(*) AS athletes
FROM (
  SELECT ID, Sex, Season, COUNT(Medal) AS medals
  FROM clean_entries
  WHERE ID IS NOT NULL
  GROUP BY ID, Sex, Season
)
GROUP BY Sex, Season, medals
