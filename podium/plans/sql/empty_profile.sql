SELECT 'curated' AS stage,
       COUNT(*) FILTER (WHERE ID IS NULL OR CAST(ID AS VARCHAR) = '') AS ID,
       COUNT(*) FILTER (WHERE Name IS NULL OR CAST(Name AS VARCHAR) = '') AS Name,
       COUNT(*) FILTER (WHERE Sex IS NULL OR CAST(Sex AS VARCHAR) = '') AS Sex,
       COUNT(*) FILTER (WHERE Age IS NULL OR CAST(Age AS VARCHAR) = '') AS Age,
       COUNT(*) FILTER (WHERE Height IS NULL OR CAST(Height AS VARCHAR) = '') AS Height,
       COUNT(*) FILTER (WHERE Weight IS NULL OR CAST(Weight AS VARCHAR) = '') AS Weight,
       COUNT(*) FILTER (WHERE Team IS NULL OR CAST(Team AS VARCHAR) = '') AS Team,
       COUNT(*) FILTER (WHERE NOC IS NULL OR CAST(NOC AS VARCHAR) = '') AS NOC,
       COUNT(*) FILTER (WHERE Region IS NULL OR CAST(Region AS VARCHAR) = '') AS Region,
       COUNT(*) FILTER (WHERE Games IS NULL OR CAST(Games AS VARCHAR) = '') AS Games,
       COUNT(*) FILTER (WHERE Year IS NULL OR CAST(Year AS VARCHAR) = '') AS Year,
       COUNT(*) FILTER (WHERE Season IS NULL OR CAST(Season AS VARCHAR) = '') AS Season,
       COUNT(*) FILTER (WHERE Sport IS NULL OR CAST(Sport AS VARCHAR) = '') AS Sport,
       COUNT(*) FILTER (WHERE Event IS NULL OR CAST(Event AS VARCHAR) = '') AS Event,
       COUNT(*) FILTER (WHERE City IS NULL OR CAST(City AS VARCHAR) = '') AS City,
       COUNT(*) FILTER (WHERE Country IS NULL OR CAST(Country AS VARCHAR) = '') AS Country,
       COUNT(*) FILTER (WHERE Medal IS NULL OR CAST(Medal AS VARCHAR) = '') AS Medal,
       COUNT(*) FILTER (WHERE Notes IS NULL OR CAST(Notes AS VARCHAR) = '') AS Notes
FROM curated_entries
UNION ALL
SELECT 'deduplicated' AS stage,
       COUNT(*) FILTER (WHERE ID IS NULL OR CAST(ID AS VARCHAR) = '') AS ID,
       COUNT(*) FILTER (WHERE Name IS NULL OR CAST(Name AS VARCHAR) = '') AS Name,
       COUNT(*) FILTER (WHERE Sex IS NULL OR CAST(Sex AS VARCHAR) = '') AS Sex,
       COUNT(*) FILTER (WHERE Age IS NULL OR CAST(Age AS VARCHAR) = '') AS Age,
       COUNT(*) FILTER (WHERE Height IS NULL OR CAST(Height AS VARCHAR) = '') AS Height,
       COUNT(*) FILTER (WHERE Weight IS NULL OR CAST(Weight AS VARCHAR) = '') AS Weight,
       COUNT(*) FILTER (WHERE Team IS NULL OR CAST(Team AS VARCHAR) = '') AS Team,
       COUNT(*) FILTER (WHERE NOC IS NULL OR CAST(NOC AS VARCHAR) = '') AS NOC,
       COUNT(*) FILTER (WHERE Region IS NULL OR CAST(Region AS VARCHAR) = '') AS Region,
       COUNT(*) FILTER (WHERE Games IS NULL OR CAST(Games AS VARCHAR) = '') AS Games,
       COUNT(*) FILTER (WHERE Year IS NULL OR CAST(Year AS VARCHAR) = '') AS Year,
       COUNT(*) FILTER (WHERE Season IS NULL OR CAST(Season AS VARCHAR) = '') AS Season,
       COUNT(*) FILTER (WHERE Sport IS NULL OR CAST(Sport AS VARCHAR) = '') AS Sport,
       COUNT(*) FILTER (WHERE Event IS NULL OR CAST(Event AS VARCHAR) = '') AS Event,
       COUNT(*) FILTER (WHERE City IS NULL OR CAST(City AS VARCHAR) = '') AS City,
       COUNT(*) FILTER (WHERE Country IS NULL OR CAST(Country AS VARCHAR) = '') AS Country,
       COUNT(*) FILTER (WHERE Medal IS NULL OR CAST(Medal AS VARCHAR) = '') AS Medal,
       COUNT(*) FILTER (WHERE Notes IS NULL OR CAST(Notes AS VARCHAR) = '') AS Notes
FROM deduplicated_entries
