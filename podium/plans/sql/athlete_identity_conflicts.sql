SELECT ID, COUNT(DISTINCT Name) AS names, COUNT(DISTINCT Sex) AS sexes,
       MIN(Name) AS first_name, MAX(Name) AS last_name, COUNT(*) AS entries
FROM clean_entries
WHERE ID IS NOT NULL
GROUP BY ID
HAVING COUNT(DISTINCT Name) > 1 OR COUNT(DISTINCT Sex) > 1
