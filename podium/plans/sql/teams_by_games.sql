SELECT Games, COUNT(DISTINCT Team) AS team_count FROM clean_entries GROUP BY Games
