SELECT Sport, COUNT(*) AS repeat_medalists, AVG(span) AS avg_span_years, MAX(span) AS max_span_years
FROM (
  SELECT Sport, ID, COUNT(DISTINCT Games) AS medal_games, MAX(Year) - MIN(Year) AS span
  FROM clean_entries
  WHERE Medal IS NOT NULL AND ID IS NOT NULL
  GROUP BY Sport, ID
  HAVING COUNT(DISTINCT Games) >= 2
)
GROUP BY Sport
