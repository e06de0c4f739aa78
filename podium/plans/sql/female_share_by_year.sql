SELECT Year, Season, athletes, female_athletes, entries, female_entries,
       CASE WHEN athletes = 0 THEN NULL ELSE CAST(female_athletes AS DOUBLE) / athletes END AS athlete_share,
       CASE WHEN entries = 0 THEN NULL ELSE CAST(female_entries AS DOUBLE) / entries END AS entry_share
FROM (
  SELECT Year, Season, COUNT(DISTINCT ID) AS athletes,
         COUNT(DISTINCT ID) FILTER (WHERE Sex = 'F') AS female_athletes,
         COUNT(*) AS entries, COUNT(*) FILTER (WHERE Sex = 'F') AS female_entries
  FROM clean_entries GROUP BY Year, Season
)
