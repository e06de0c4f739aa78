SELECT Sex, COUNT(DISTINCT ID) AS gender_count FROM clean_entries GROUP BY Sex
