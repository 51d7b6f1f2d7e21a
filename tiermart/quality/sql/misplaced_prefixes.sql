WITH points AS (
    SELECT geolocation_zip_code_prefix AS prefix,
        as_double(geolocation_lat) AS y, as_double(geolocation_lng) AS x
    FROM raw_geolocation WHERE ('geolocation', _snapshot_id) IN (FROM current_ids)
),
fullest AS (
    SELECT prefix, count(*) AS agreeing_points, avg(y) AS suggested_lat, avg(x) AS suggested_lng,
        (sum(count(*)) OVER (PARTITION BY prefix))::BIGINT AS points
    FROM points WHERE abs(y) <= 90 AND abs(x) <= 180
    GROUP BY prefix, floor(y), floor(x)
    QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, floor(y), floor(x)) = 1
)
SELECT prefix AS zip_code_prefix, lat AS kept_lat, lng AS kept_lng, fullest.* EXCLUDE (prefix),
    if(abs(lat) <= 90 AND abs(lng) <= 180, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(lat - suggested_lat) / 2) ** 2 + cos(radians(lat))
            * cos(radians(suggested_lat)) * sin(radians(lng - suggested_lng) / 2) ** 2
    ))), NULL) AS offset_km
FROM kept_points JOIN fullest USING (prefix)
WHERE coalesce(offset_km > 200, true)
