SELECT e.City, e.NOC, e.ID, e.Name, e.Sex, e.Age, e.Height, e.Weight, e.Team, e.Games, e.Year,
       e.Season, e.Sport, e.Event, e.Medal, r.region, r.notes, h.Country
FROM typed_entries e
LEFT JOIN noc_regions r ON e.NOC = r.NOC
LEFT JOIN host_dimension h ON e.City = h.City
