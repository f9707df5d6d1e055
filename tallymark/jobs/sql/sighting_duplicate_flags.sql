SELECT *,
    CASE
        WHEN row_number() OVER sighting = 1 THEN 'Y'
        WHEN count(*) OVER (
            PARTITION BY video_camera_oid, item_name, timestamp_detected, detection_oid,
                geographical_location_oid) > 1 THEN 'X'
        ELSE 'N'
    END AS valid_flag,
    first_value(detection_oid) OVER sighting AS kept_detection_oid
FROM detections
WINDOW sighting AS (
    PARTITION BY video_camera_oid, item_name, timestamp_detected
    ORDER BY detection_oid NULLS LAST, geographical_location_oid NULLS LAST)
