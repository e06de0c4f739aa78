SELECT Name, COUNT(Games) AS games_count FROM clean_entries GROUP BY Name
