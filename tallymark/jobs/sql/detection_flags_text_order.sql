WITH records AS (
    SELECT *,
        concat_ws(',', coalesce(geographical_location_oid::VARCHAR, 'null'), coalesce(video_camera_oid::VARCHAR, 'null'),
            coalesce(detection_oid::VARCHAR, 'null'), coalesce(item_name, 'null'),
            coalesce(timestamp_detected::VARCHAR, 'null')) AS record_text
    FROM detections
)
SELECT * EXCLUDE (record_text),
    CASE
        WHEN row_number() OVER (
            PARTITION BY detection_oid ORDER BY record_text DESC, item_name DESC NULLS FIRST) = 1 THEN 'Y'
        WHEN count(*) OVER (PARTITION BY record_text, item_name) > 1 THEN 'X'
        ELSE 'N'
    END AS valid_flag
FROM records
