SELECT ID, COUNT(DISTINCT Name) AS names, MIN(Year) AS first_year, MAX(Year) AS last_year,
       COUNT(DISTINCT Games) AS games, COUNT(*) AS entries, COUNT(Medal) AS medals,
       COUNT(*) FILTER (WHERE Medal = 'Gold') AS golds
FROM clean_entries WHERE ID IS NOT NULL GROUP BY ID
