SELECT NOC, Region, AVG(Age) AS avg_age, AVG(Height) AS avg_height, AVG(Weight) AS avg_weight
FROM clean_entries GROUP BY NOC, Region
