SELECT Region, Sex, AVG(Weight) AS avg_weight FROM clean_entries GROUP BY Region, Sex
