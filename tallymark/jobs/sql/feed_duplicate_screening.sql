-- Rows compare field by field, with nulls equal to each other and greatest.
WITH history AS (
    SELECT detection_oid AS known_id,
        list(DISTINCT row(timestamp_detected, geographical_location_oid, video_camera_oid, item_name)) AS versions
    FROM detections
    GROUP BY detection_oid
),
deliveries AS (
    SELECT *, row(timestamp_detected, geographical_location_oid, video_camera_oid, item_name) AS delivered
    FROM detection_feed
)
SELECT delivery_id, batch_no, detection_oid,
    CASE
        WHEN versions IS NULL THEN 'new'
        WHEN list_contains(versions, delivered) THEN 'identical'
        WHEN list_min(list_append(versions, delivered)) IS NOT DISTINCT FROM delivered THEN 'supersedes'
        ELSE 'conflicting'
    END AS status
FROM deliveries LEFT JOIN history ON detection_oid IS NOT DISTINCT FROM known_id
