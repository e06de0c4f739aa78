SELECT Sport,
       COUNT(*) FILTER (WHERE Sex = 'M') AS male_count,
       COUNT(*) FILTER (WHERE Sex = 'F') AS female_count
FROM (SELECT DISTINCT ID, Name, Sex, Sport FROM clean_entries)
GROUP BY Sport
