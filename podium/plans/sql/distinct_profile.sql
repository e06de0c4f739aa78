SELECT 'curated_clean' AS stage,
       COUNT(DISTINCT ID) AS IDs,
       COUNT(DISTINCT Name) AS Names,
       COUNT(DISTINCT Sex) AS Sex,
       COUNT(DISTINCT Team) AS Teams,
       COUNT(DISTINCT NOC) AS NOCs,
       COUNT(DISTINCT Region) AS Regions,
       COUNT(DISTINCT Sport) AS Sports,
       COUNT(DISTINCT Event) AS Events,
       COUNT(DISTINCT Games) AS Games,
       COUNT(DISTINCT City) AS Cities,
       COUNT(DISTINCT Country) AS Countries,
       COUNT(DISTINCT Year) AS Years,
       COUNT(DISTINCT Season) AS Season,
       COUNT(DISTINCT Medal) AS Medals
FROM curated_clean_entries
UNION ALL
SELECT 'clean' AS stage,
       COUNT(DISTINCT ID) AS IDs,
       COUNT(DISTINCT Name) AS Names,
       COUNT(DISTINCT Sex) AS Sex,
       COUNT(DISTINCT Team) AS Teams,
       COUNT(DISTINCT NOC) AS NOCs,
       COUNT(DISTINCT Region) AS Regions,
       COUNT(DISTINCT Sport) AS Sports,
       COUNT(DISTINCT Event) AS Events,
       COUNT(DISTINCT Games) AS Games,
       COUNT(DISTINCT City) AS Cities,
       COUNT(DISTINCT Country) AS Countries,
       COUNT(DISTINCT Year) AS Years,
       COUNT(DISTINCT Season) AS Season,
       COUNT(DISTINCT Medal) AS Medals
FROM clean_entries
