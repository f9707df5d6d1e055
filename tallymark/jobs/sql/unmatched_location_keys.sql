SELECT geographical_location_oid, count(*) AS detection_count, count(DISTINCT video_camera_oid) AS camera_count,
    min(timestamp_detected) AS first_seen, max(timestamp_detected) AS last_seen
FROM valid_detections ANTI JOIN location_names ON geographical_location_oid IS NOT DISTINCT FROM location_id
GROUP BY ALL
