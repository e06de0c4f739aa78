SELECT MIN(Year) AS min_year, MAX(Year) AS max_year, MIN(Age) AS min_age, MAX(Age) AS max_age,
       MIN(Height) AS min_height, MAX(Height) AS max_height,
       MIN(Weight) AS min_weight, MAX(Weight) AS max_weight
FROM clean_entries
