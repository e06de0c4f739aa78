SELECT * FROM (
WITH careers AS (SELECT Sport, ID, MAX(Year) - MIN(Year) AS years, MAX(Year) AS last FROM clean_entries WHERE ID IS NOT NULL GROUP BY Sport, ID),
marked AS (SELECT *, last < MAX(last) OVER (PARTITION BY Sport) AS ended FROM careers),
steps AS (
  SELECT Sport, years, (SELECT COUNT(*) FROM marked o WHERE o.Sport = m.Sport AND o.years >= m.years) AS at_risk, COUNT(*) AS ended
  FROM marked m WHERE ended GROUP BY Sport, years)
SELECT Sport, years, at_risk, ended, PRODUCT(1 - ended / at_risk) OVER (PARTITION BY Sport ORDER BY years) AS survival FROM steps)
