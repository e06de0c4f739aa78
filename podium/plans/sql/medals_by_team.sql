SELECT Team, COUNT(Medal) AS medal_count FROM clean_entries GROUP BY Team
