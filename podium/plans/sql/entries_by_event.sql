SELECT Event, COUNT(*) AS count FROM clean_entries GROUP BY Event
