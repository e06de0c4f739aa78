SELECT CAST(ROW_NUMBER() OVER (ORDER BY medal_count DESC, Team ASC NULLS LAST) AS INTEGER) AS rank,
       Team, medal_count
FROM (SELECT Team, COUNT(Medal) AS medal_count FROM clean_entries GROUP BY Team)
ORDER BY medal_count DESC, Team ASC NULLS LAST
LIMIT 10
