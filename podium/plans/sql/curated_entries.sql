SELECT ID, Name, Sex, Age, Height, Weight, Team, NOC,
       CASE WHEN NOC = 'SGP' THEN 'Singapore'
            WHEN region = 'USA' THEN 'United States'
            WHEN region = 'UK' THEN 'United Kingdom'
            WHEN Team = 'Tuvalu' THEN 'Tuvalu'
            ELSE region END AS Region,
       Games, Year, Season, Sport, Event, City,
       CASE WHEN Country = 'Yugoslavia' THEN 'Serbia' ELSE Country END AS Country,
       Medal, notes AS Notes
FROM enriched_entries
