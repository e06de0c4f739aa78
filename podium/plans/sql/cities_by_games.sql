SELECT Games, COUNT(DISTINCT City) AS city_count FROM clean_entries GROUP BY Games
