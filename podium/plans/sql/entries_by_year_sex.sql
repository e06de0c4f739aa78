SELECT Year, Sex, COUNT(Sex) AS gender_yearly_count FROM clean_entries GROUP BY Year, Sex
