SELECT Season, Games, Event,
       CASE WHEN NOT held THEN 'dropped' WHEN last_held IS NULL THEN 'new' ELSE 'returned' END AS change, last_held
FROM (SELECT g.Season, g.Games, g.previous, e.Event,
             BOOL_OR(c.Games = g.Games) AS held, MAX(c.Games) FILTER (WHERE c.Games < g.Games) AS last_held
      FROM (SELECT Season, Games, LAG(Games) OVER (PARTITION BY Season ORDER BY Games) AS previous
            FROM (SELECT DISTINCT Season, Games FROM clean_entries WHERE Season IS NOT NULL AND Games IS NOT NULL)) g
      JOIN (SELECT DISTINCT Season, Event FROM clean_entries WHERE Event IS NOT NULL) e USING (Season)
      JOIN (SELECT DISTINCT Season, Games, Event FROM clean_entries) c ON c.Season = g.Season AND c.Event = e.Event
      GROUP BY g.Season, g.Games, g.previous, e.Event)
WHERE previous IS NOT NULL AND held <> COALESCE(last_held = previous, FALSE)
