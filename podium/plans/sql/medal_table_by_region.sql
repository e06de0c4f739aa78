SELECT Region,
       COUNT(*) FILTER (WHERE Medal = 'Gold') AS gold,
       COUNT(*) FILTER (WHERE Medal = 'Silver') AS silver,
       COUNT(*) FILTER (WHERE Medal = 'Bronze') AS bronze,
       COUNT(Medal) AS total
FROM clean_entries GROUP BY Region
