WITH examined AS (
    SELECT delivery_id, batch_no, video_camera_oid,
        concat_ws(',',
            if(detection_oid IS NULL, 'no_id', NULL),
            if(coalesce(item_name, '') = '', 'no_item', NULL),
            if(timestamp_detected IS NULL, 'no_time', NULL),
            if(is_named, NULL, 'unknown_location')) AS faults
    FROM detection_feed LEFT JOIN location_names ON geographical_location_oid IS NOT DISTINCT FROM location_id
)
SELECT *,
    CASE
        WHEN faults <> '' THEN 'quarantined'
        WHEN 5 * count(*) FILTER (faults <> '') OVER load > count(*) OVER load THEN 'held'
        ELSE 'published'
    END AS outcome
FROM examined
WINDOW load AS (PARTITION BY batch_no, video_camera_oid)
