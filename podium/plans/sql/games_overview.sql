SELECT Games, COUNT(*) AS entries, COUNT(DISTINCT ID) AS athletes, COUNT(DISTINCT Team) AS teams,
       COUNT(DISTINCT Event) AS events, COUNT(DISTINCT Sport) AS sports, COUNT(DISTINCT City) AS cities,
       COUNT(Medal) AS medals
FROM clean_entries GROUP BY Games
