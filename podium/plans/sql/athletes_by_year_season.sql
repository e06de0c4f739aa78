SELECT Year, Season, COUNT(DISTINCT ID) AS athlete_yearly_count FROM clean_entries GROUP BY Year, Season
