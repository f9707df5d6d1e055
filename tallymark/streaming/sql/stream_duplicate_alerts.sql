SELECT delivery_id, detection_oid,
    CASE
        WHEN row_number() OVER (
            PARTITION BY detection_oid, geographical_location_oid, video_camera_oid, item_name, timestamp_detected
            ORDER BY received_at, delivery_id) > 1 THEN 'X'
        ELSE 'N'
    END AS valid_flag,
    first_value(delivery_id) OVER arrivals AS first_delivery_id,
    row_number() OVER arrivals - 1 AS repeat_no
FROM detection_feed
WINDOW arrivals AS (PARTITION BY detection_oid ORDER BY received_at, delivery_id)
QUALIFY repeat_no > 0
