SELECT ID, Name, Sex, Age, Height, Weight, Team, NOC,
       CASE WHEN Region = 'NA' THEN NULL ELSE Region END AS Region,
       Games, Year, Season, Sport, Event, City, Country,
       CASE WHEN Medal = 'NA' THEN NULL ELSE Medal END AS Medal, Notes
FROM deduplicated_entries
