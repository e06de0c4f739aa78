SELECT h.Games, h.Country, h.home_entries, h.home_medals, h.home_medals / h.home_entries AS home_rate,
       COUNT(o.Games) AS other_entries, COUNT(o.Medal) AS other_medals,
       COUNT(o.Medal) / NULLIF(COUNT(o.Games), 0) AS other_rate,
       h.home_medals / h.home_entries - COUNT(o.Medal) / NULLIF(COUNT(o.Games), 0) AS advantage
FROM (SELECT Games, Country, COUNT(*) AS home_entries, COUNT(Medal) AS home_medals, LIST(DISTINCT NOC) AS committees
      FROM clean_entries WHERE Region = Country GROUP BY Games, Country) h
LEFT JOIN clean_entries o ON LIST_CONTAINS(h.committees, o.NOC) AND o.Games <> h.Games
GROUP BY h.Games, h.Country, h.home_entries, h.home_medals
