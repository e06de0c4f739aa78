SELECT Sport, Sex, COUNT(*) AS n, AVG(Height) AS mean_height, AVG(Weight) AS mean_weight,
       CASE WHEN COUNT(*) >= 2 AND VAR_SAMP(Height) > 0 AND VAR_SAMP(Weight) > 0
            THEN GREATEST(-1.0, LEAST(1.0, CORR(Height, Weight))) END AS correlation
FROM clean_entries
WHERE Height IS NOT NULL AND Weight IS NOT NULL
GROUP BY Sport, Sex
