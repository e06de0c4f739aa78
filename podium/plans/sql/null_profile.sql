SELECT 'curated' AS stage,
       COUNT(*) FILTER (WHERE ID IS NULL) AS ID,
       COUNT(*) FILTER (WHERE Name IS NULL) AS Name,
       COUNT(*) FILTER (WHERE Sex IS NULL) AS Sex,
       COUNT(*) FILTER (WHERE Age IS NULL) AS Age,
       COUNT(*) FILTER (WHERE Height IS NULL) AS Height,
       COUNT(*) FILTER (WHERE Weight IS NULL) AS Weight,
       COUNT(*) FILTER (WHERE Team IS NULL) AS Team,
       COUNT(*) FILTER (WHERE NOC IS NULL) AS NOC,
       COUNT(*) FILTER (WHERE Region IS NULL) AS Region,
       COUNT(*) FILTER (WHERE Games IS NULL) AS Games,
       COUNT(*) FILTER (WHERE Year IS NULL) AS Year,
       COUNT(*) FILTER (WHERE Season IS NULL) AS Season,
       COUNT(*) FILTER (WHERE Sport IS NULL) AS Sport,
       COUNT(*) FILTER (WHERE Event IS NULL) AS Event,
       COUNT(*) FILTER (WHERE City IS NULL) AS City,
       COUNT(*) FILTER (WHERE Country IS NULL) AS Country,
       COUNT(*) FILTER (WHERE Medal IS NULL) AS Medal,
       COUNT(*) FILTER (WHERE Notes IS NULL) AS Notes
FROM curated_entries
UNION ALL
SELECT 'deduplicated' AS stage,
       COUNT(*) FILTER (WHERE ID IS NULL) AS ID,
       COUNT(*) FILTER (WHERE Name IS NULL) AS Name,
       COUNT(*) FILTER (WHERE Sex IS NULL) AS Sex,
       COUNT(*) FILTER (WHERE Age IS NULL) AS Age,
       COUNT(*) FILTER (WHERE Height IS NULL) AS Height,
       COUNT(*) FILTER (WHERE Weight IS NULL) AS Weight,
       COUNT(*) FILTER (WHERE Team IS NULL) AS Team,
       COUNT(*) FILTER (WHERE NOC IS NULL) AS NOC,
       COUNT(*) FILTER (WHERE Region IS NULL) AS Region,
       COUNT(*) FILTER (WHERE Games IS NULL) AS Games,
       COUNT(*) FILTER (WHERE Year IS NULL) AS Year,
       COUNT(*) FILTER (WHERE Season IS NULL) AS Season,
       COUNT(*) FILTER (WHERE Sport IS NULL) AS Sport,
       COUNT(*) FILTER (WHERE Event IS NULL) AS Event,
       COUNT(*) FILTER (WHERE City IS NULL) AS City,
       COUNT(*) FILTER (WHERE Country IS NULL) AS Country,
       COUNT(*) FILTER (WHERE Medal IS NULL) AS Medal,
       COUNT(*) FILTER (WHERE Notes IS NULL) AS Notes
FROM deduplicated_entries
