SELECT Region, Year, Season, COUNT(*) AS entries, COUNT(DISTINCT ID) AS athletes,
       COUNT(Medal) AS medals, COUNT(*) FILTER (WHERE Medal = 'Gold') AS golds
FROM clean_entries GROUP BY Region, Year, Season
