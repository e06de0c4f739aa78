SELECT Region, Sex, AVG(Height) AS avg_height FROM clean_entries GROUP BY Region, Sex
