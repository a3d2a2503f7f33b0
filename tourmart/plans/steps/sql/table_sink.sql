SELECT table_name, count(*) AS total
FROM (
    SELECT 'providers' AS table_name FROM providers
    UNION ALL SELECT 'services' FROM services
    UNION ALL SELECT 'tourists' FROM tourists
    UNION ALL SELECT 'searches' FROM searches
    UNION ALL SELECT 'interests' FROM interests
    UNION ALL SELECT 'bookings' FROM bookings
)
GROUP BY table_name
