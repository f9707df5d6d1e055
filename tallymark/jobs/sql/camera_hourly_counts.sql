SELECT geographical_location, video_camera_oid, date_trunc('hour', timestamp_detected) AS hour_start,
    count(*) AS count, count(DISTINCT item_name) AS item_count
FROM ods
GROUP BY ALL
