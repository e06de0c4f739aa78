SELECT Games, COUNT(*) AS entries,
       COUNT(*) FILTER (WHERE Medal IS NOT NULL AND Medal <> 'NA') AS medal_rows
FROM athlete_events GROUP BY Games
