SELECT Games, COUNT(DISTINCT Event) AS event_count FROM clean_entries GROUP BY Games
