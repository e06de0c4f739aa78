SELECT ID, Name, Sex,
       TRY_CAST(regexp_extract(Age, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS Age,
       TRY_CAST(regexp_extract(Height, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS Height,
       TRY_CAST(regexp_extract(Weight, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS Weight,
       Team, NOC, Games, Year, Season, City, Sport, Event, Medal
FROM athlete_events
