SELECT Year, Season, COUNT(DISTINCT Sport) AS sports_yearly_count FROM clean_entries GROUP BY Year, Season
