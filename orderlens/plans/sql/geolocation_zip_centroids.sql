-- Mean coordinate per zip prefix over distinct raw points.
WITH d AS (SELECT DISTINCT * FROM geolocation)
SELECT CAST(geolocation_zip_code_prefix AS INTEGER) AS zip_code_prefix,
    CAST(count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS BIGINT) AS point_count,
    avg(geolocation_lat) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS lat,
    avg(geolocation_lng) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS lng
FROM d WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY geolocation_zip_code_prefix
