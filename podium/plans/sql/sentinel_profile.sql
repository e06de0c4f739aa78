SELECT 'deduplicated' AS stage,
       COUNT(*) FILTER (WHERE ID IS NULL OR CAST(ID AS VARCHAR) = 'NA') AS ID,
       COUNT(*) FILTER (WHERE Name IS NULL OR CAST(Name AS VARCHAR) = 'NA') AS Name,
       COUNT(*) FILTER (WHERE Sex IS NULL OR CAST(Sex AS VARCHAR) = 'NA') AS Sex,
       COUNT(*) FILTER (WHERE Age IS NULL OR CAST(Age AS VARCHAR) = 'NA') AS Age,
       COUNT(*) FILTER (WHERE Height IS NULL OR CAST(Height AS VARCHAR) = 'NA') AS Height,
       COUNT(*) FILTER (WHERE Weight IS NULL OR CAST(Weight AS VARCHAR) = 'NA') AS Weight,
       COUNT(*) FILTER (WHERE Team IS NULL OR CAST(Team AS VARCHAR) = 'NA') AS Team,
       COUNT(*) FILTER (WHERE NOC IS NULL OR CAST(NOC AS VARCHAR) = 'NA') AS NOC,
       COUNT(*) FILTER (WHERE Region IS NULL OR CAST(Region AS VARCHAR) = 'NA') AS Region,
       COUNT(*) FILTER (WHERE Games IS NULL OR CAST(Games AS VARCHAR) = 'NA') AS Games,
       COUNT(*) FILTER (WHERE Year IS NULL OR CAST(Year AS VARCHAR) = 'NA') AS Year,
       COUNT(*) FILTER (WHERE Season IS NULL OR CAST(Season AS VARCHAR) = 'NA') AS Season,
       COUNT(*) FILTER (WHERE Sport IS NULL OR CAST(Sport AS VARCHAR) = 'NA') AS Sport,
       COUNT(*) FILTER (WHERE Event IS NULL OR CAST(Event AS VARCHAR) = 'NA') AS Event,
       COUNT(*) FILTER (WHERE City IS NULL OR CAST(City AS VARCHAR) = 'NA') AS City,
       COUNT(*) FILTER (WHERE Country IS NULL OR CAST(Country AS VARCHAR) = 'NA') AS Country,
       COUNT(*) FILTER (WHERE Medal IS NULL OR CAST(Medal AS VARCHAR) = 'NA') AS Medal,
       COUNT(*) FILTER (WHERE Notes IS NULL OR CAST(Notes AS VARCHAR) = 'NA') AS Notes
FROM deduplicated_entries
