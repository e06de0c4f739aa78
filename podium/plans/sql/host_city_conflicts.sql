SELECT c.City, c.countries, c.country_count,
       (SELECT COUNT(*) FROM athlete_events a WHERE a.City = c.City) AS fact_rows
FROM (
  SELECT City, list_sort(list(DISTINCT Country)) AS countries, COUNT(DISTINCT Country) AS country_count
  FROM host_dimension
  GROUP BY City
  HAVING COUNT(DISTINCT Country) >= 2
) c
