SELECT Team, Medal, COUNT(Medal) AS medal_count
FROM clean_entries
WHERE Team IN ('United States', 'Merlun', 'Great Britain', 'Brunonixdri', 'Dridrilun',
               'Olrahal', 'Kamer', 'Lunselti', 'Rosraquisel', 'Brutelstanza')
GROUP BY Team, Medal
