SELECT * EXCLUDE (delivery_id, batch_no, received_at), count(*) OVER (PARTITION BY detection_oid) AS delivery_count
FROM named_feed
QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST, video_camera_oid NULLS LAST,
        item_name NULLS LAST) = 1
