SELECT Region, Year, medals, share,
       LAG(share) OVER (PARTITION BY Region ORDER BY Year) AS previous_share,
       share - LAG(share) OVER (PARTITION BY Region ORDER BY Year) AS share_change
FROM (
  SELECT Region, Year, medals, CAST(medals AS DOUBLE) / SUM(medals) OVER (PARTITION BY Year) AS share
  FROM (
    SELECT Region, Year, COUNT(*) AS medals
    FROM clean_entries
    WHERE Medal IS NOT NULL AND Year IS NOT NULL
    GROUP BY Region, Year
  )
)
