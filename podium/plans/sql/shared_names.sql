SELECT Name, COUNT(DISTINCT ID) AS count FROM clean_entries GROUP BY Name
