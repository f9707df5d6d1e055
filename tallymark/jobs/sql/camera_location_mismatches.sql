SELECT video_camera_oid, geographical_location_oid AS reported_location_oid, registered_location_oid,
    count(*) AS detection_count, max(timestamp_detected) AS last_seen
FROM valid_detections JOIN current_cameras ON video_camera_oid = camera_id
WHERE geographical_location_oid <> registered_location_oid
GROUP BY ALL
