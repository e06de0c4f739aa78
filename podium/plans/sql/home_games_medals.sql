SELECT Games, Country, COUNT(*) AS entries, COUNT(Medal) AS medals,
       COUNT(*) FILTER (WHERE Region = Country) AS home_entries,
       COUNT(*) FILTER (WHERE Region = Country AND Medal IS NOT NULL) AS home_medals
FROM clean_entries WHERE Country IS NOT NULL GROUP BY Games, Country
