SELECT 'noc_regions' AS lookup, NOC AS key_value, COUNT(*) AS fact_rows
FROM athlete_events a
WHERE NOT EXISTS (SELECT 1 FROM noc_regions r WHERE r.NOC = a.NOC)
GROUP BY NOC
UNION ALL
SELECT 'host_cities', City, COUNT(*)
FROM athlete_events a
WHERE NOT EXISTS (SELECT 1 FROM host_dimension h WHERE h.City = a.City)
GROUP BY City
