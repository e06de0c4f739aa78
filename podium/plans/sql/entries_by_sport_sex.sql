SELECT Sport, Sex, COUNT(Sex) AS gender_count FROM clean_entries GROUP BY Sport, Sex
