SELECT ID, Name, Sex, Age, Height, Weight, Team, NOC, Region, Games, Year, Season, Sport, Event,
       City, Country, Medal, Notes
FROM curated_entries
GROUP BY ALL
HAVING COUNT(ID) > 1
