SELECT prefix AS geolocation_zip_code_prefix, lat AS geolocation_lat, lng AS geolocation_lng,
    city AS geolocation_city, state AS geolocation_state,
    _snapshot_id, 'bronze.geolocation' AS _source_table
FROM kept_points
