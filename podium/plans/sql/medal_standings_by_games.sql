SELECT Games, NOC, RANK() OVER (PARTITION BY Games ORDER BY gold DESC, silver DESC, bronze DESC) AS rank, gold, silver, bronze, total
FROM (SELECT Games, NOC, COUNT(*) FILTER (WHERE Medal = 'Gold') AS gold, COUNT(*) FILTER (WHERE Medal = 'Silver') AS silver,
             COUNT(*) FILTER (WHERE Medal = 'Bronze') AS bronze, COUNT(*) AS total
      FROM (SELECT DISTINCT Games, Event, NOC, Team, Medal FROM clean_entries
            WHERE NOC IS NOT NULL AND Medal IN ('Gold', 'Silver', 'Bronze'))
      GROUP BY Games, NOC)
