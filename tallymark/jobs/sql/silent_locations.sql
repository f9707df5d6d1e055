SELECT location_id AS geographical_location_oid, location_name AS geographical_location,
    count(is_detection) AS detection_count, max(timestamp_detected) AS last_seen
FROM location_names
LEFT JOIN (SELECT *, true AS is_detection FROM valid_detections) AS seen
    ON location_id IS NOT DISTINCT FROM seen.geographical_location_oid
GROUP BY location_id, location_name
HAVING last_seen IS NULL OR last_seen < TIMESTAMP '2025-03-28 00:00:00'
