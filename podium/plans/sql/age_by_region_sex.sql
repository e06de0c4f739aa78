SELECT Region, Sex, AVG(Age) AS avg_age FROM clean_entries GROUP BY Region, Sex
