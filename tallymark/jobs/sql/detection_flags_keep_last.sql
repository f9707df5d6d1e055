SELECT *,
    CASE
        WHEN row_number() OVER (
            PARTITION BY detection_oid
            ORDER BY geographical_location_oid DESC NULLS FIRST, video_camera_oid DESC NULLS FIRST,
                item_name DESC NULLS FIRST, timestamp_detected DESC NULLS FIRST) = 1 THEN 'Y'
        WHEN count(*) OVER (
            PARTITION BY detection_oid, geographical_location_oid, video_camera_oid, item_name,
                timestamp_detected) > 1 THEN 'X'
        ELSE 'N'
    END AS valid_flag
FROM detections
