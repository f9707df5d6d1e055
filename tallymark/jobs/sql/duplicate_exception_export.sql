SELECT source, geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
    geographical_location, valid_flag
FROM (
    SELECT 'detections' AS source, * FROM flagged_detections
    UNION ALL BY NAME
    SELECT 'locations' AS source, * FROM flagged_locations
)
WHERE valid_flag <> 'Y'
