SELECT Year, Season, City,
       CASE WHEN found.country = 'Yugoslavia' THEN 'Serbia' ELSE found.country END AS Country,
       found.source AS matched_by, entries
FROM (
  SELECT Year, Season, City, entries,
         CASE WHEN len(of_city_year) = 1 THEN {'country': of_city_year[1], 'source': 'city_year'}
              WHEN len(of_city) = 1 THEN {'country': of_city[1], 'source': 'city'}
              WHEN len(of_games) = 1 THEN {'country': of_games[1], 'source': 'games'} END AS found
  FROM (
    SELECT e.Year, e.Season, e.City, e.entries,
           LIST(DISTINCT h.Country) FILTER (h.Country IS NOT NULL AND h.City = e.City AND h.Year = e.Year) AS of_city_year,
           LIST(DISTINCT h.Country) FILTER (h.Country IS NOT NULL AND h.City = e.City) AS of_city,
           LIST(DISTINCT h.Country) FILTER (h.Country IS NOT NULL AND h.Year = e.Year
             AND CASE e.Season WHEN 'Summer' THEN h.Summer WHEN 'Winter' THEN h.Winter END <> '-') AS of_games
    FROM (SELECT Year, Season, City, COUNT(*) AS entries FROM athlete_events GROUP BY ALL) e
    CROSS JOIN host_cities h
    GROUP BY ALL
  )
)
