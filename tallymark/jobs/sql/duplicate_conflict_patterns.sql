SELECT detection_oid,
    count(*) AS row_count,
    count(DISTINCT (geographical_location_oid, video_camera_oid, item_name, timestamp_detected)) AS version_count,
    count(DISTINCT [geographical_location_oid]) > 1 AS location_differs,
    count(DISTINCT [video_camera_oid]) > 1 AS camera_differs,
    count(DISTINCT [item_name]) > 1 AS item_differs,
    count(DISTINCT [timestamp_detected]) > 1 AS time_differs,
    min(timestamp_detected) AS first_time,
    max(timestamp_detected) AS last_time
FROM detections
GROUP BY detection_oid
HAVING version_count > 1
