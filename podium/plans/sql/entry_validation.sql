SELECT *
FROM (
  SELECT ID, Name, Sex, Age, Height, Weight, Team, NOC, Games, Year, Season, City, Sport, Event, Medal,
         list_filter([
           CASE WHEN Age IS NOT NULL AND Age <> 'NA' AND Age <> ''
                     AND TRY_CAST(regexp_extract(Age, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
                THEN 'bad_age' END,
           CASE WHEN Height IS NOT NULL AND Height <> 'NA' AND Height <> ''
                     AND TRY_CAST(regexp_extract(Height, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NULL
                THEN 'bad_height' END,
           CASE WHEN Sex IS NULL OR Sex NOT IN ('M', 'F') THEN 'bad_sex' END,
           CASE WHEN Weight IS NOT NULL AND Weight <> 'NA' AND Weight <> ''
                     AND TRY_CAST(regexp_extract(Weight, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) IS NULL
                THEN 'bad_weight' END,
           CASE WHEN Games IS NULL OR Year IS NULL OR Season IS NULL
                     OR Games <> CAST(Year AS VARCHAR) || ' ' || Season THEN 'games_mismatch' END,
           CASE WHEN ID IS NULL THEN 'missing_id' END,
           CASE WHEN NOC IS NULL THEN 'missing_noc' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM athlete_events
)
WHERE len(reasons) > 0
