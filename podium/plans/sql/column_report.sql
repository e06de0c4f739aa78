SELECT col_name, data_type, CAST(position AS INTEGER) AS position, non_null
FROM (
  SELECT 'ID' AS col_name, 'bigint' AS data_type, 1 AS position, COUNT(ID) AS non_null FROM clean_entries
  UNION ALL SELECT 'Name', 'string', 2, COUNT(Name) FROM clean_entries
  UNION ALL SELECT 'Sex', 'string', 3, COUNT(Sex) FROM clean_entries
  UNION ALL SELECT 'Age', 'int', 4, COUNT(Age) FROM clean_entries
  UNION ALL SELECT 'Height', 'int', 5, COUNT(Height) FROM clean_entries
  UNION ALL SELECT 'Weight', 'double', 6, COUNT(Weight) FROM clean_entries
  UNION ALL SELECT 'Team', 'string', 7, COUNT(Team) FROM clean_entries
  UNION ALL SELECT 'NOC', 'string', 8, COUNT(NOC) FROM clean_entries
  UNION ALL SELECT 'Region', 'string', 9, COUNT(Region) FROM clean_entries
  UNION ALL SELECT 'Games', 'string', 10, COUNT(Games) FROM clean_entries
  UNION ALL SELECT 'Year', 'int', 11, COUNT(Year) FROM clean_entries
  UNION ALL SELECT 'Season', 'string', 12, COUNT(Season) FROM clean_entries
  UNION ALL SELECT 'Sport', 'string', 13, COUNT(Sport) FROM clean_entries
  UNION ALL SELECT 'Event', 'string', 14, COUNT(Event) FROM clean_entries
  UNION ALL SELECT 'City', 'string', 15, COUNT(City) FROM clean_entries
  UNION ALL SELECT 'Country', 'string', 16, COUNT(Country) FROM clean_entries
  UNION ALL SELECT 'Medal', 'string', 17, COUNT(Medal) FROM clean_entries
  UNION ALL SELECT 'Notes', 'string', 18, COUNT(Notes) FROM clean_entries
)
