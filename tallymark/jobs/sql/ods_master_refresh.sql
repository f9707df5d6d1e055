SELECT detection_oid, geographical_location_oid, geographical_location AS old_location, updated_name AS new_location
FROM ods JOIN latest_updates ON geographical_location_oid IS NOT DISTINCT FROM updated_id
WHERE geographical_location IS DISTINCT FROM updated_name
