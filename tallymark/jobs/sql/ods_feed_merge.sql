WITH kept AS (
    SELECT * EXCLUDE (delivery_id, received_at)
    FROM (SELECT * FROM detections UNION ALL BY NAME SELECT * FROM detection_feed)
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST, video_camera_oid NULLS LAST,
            item_name NULLS LAST, batch_no NULLS FIRST) = 1
)
SELECT kept.* EXCLUDE (batch_no), if(is_named, location_name, 'not found') AS geographical_location, batch_no
FROM kept LEFT JOIN location_names ON geographical_location_oid IS NOT DISTINCT FROM location_id
