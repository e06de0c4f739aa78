SELECT ID, Name, Sex, Sport, Games, Event, measure, value, median,
       0.6745 * (value - median) / spread AS score
FROM (
  SELECT *, MEDIAN(ABS(value - median)) OVER (PARTITION BY measure, Sport, Sex) AS spread
  FROM (
    SELECT *, MEDIAN(value) OVER (PARTITION BY measure, Sport, Sex) AS median
    FROM (
      SELECT ID, Name, Sex, Sport, Games, Event, 'Age' AS measure, CAST(Age AS DOUBLE) AS value FROM clean_entries
      UNION ALL
      SELECT ID, Name, Sex, Sport, Games, Event, 'Height', Height FROM clean_entries
      UNION ALL
      SELECT ID, Name, Sex, Sport, Games, Event, 'Weight', Weight FROM clean_entries
    )
    WHERE value IS NOT NULL
  )
)
WHERE spread > 0 AND ABS(0.6745 * (value - median) / spread) > 3.5
