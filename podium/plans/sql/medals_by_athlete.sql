SELECT Name, Medal, COUNT(Medal) AS medal_count FROM clean_entries WHERE Medal IS NOT NULL GROUP BY Name, Medal
