SELECT City, Games, COUNT(DISTINCT Games) AS game_count FROM clean_entries GROUP BY City, Games
