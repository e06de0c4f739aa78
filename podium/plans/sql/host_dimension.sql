SELECT DISTINCT City, Country FROM host_cities WHERE Country IS NOT NULL
