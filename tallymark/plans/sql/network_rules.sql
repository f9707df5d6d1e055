-- The cleaning rules of the camera network, as common table expressions that every definition may use.
WITH flagged_detections AS (
    SELECT *,
        CASE
            WHEN row_number() OVER (
                PARTITION BY detection_oid
                ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST,
                    video_camera_oid NULLS LAST, item_name NULLS LAST) = 1 THEN 'Y'
            WHEN count(*) OVER (
                PARTITION BY detection_oid, timestamp_detected, geographical_location_oid, video_camera_oid,
                    item_name) > 1 THEN 'X'
            ELSE 'N'
        END AS valid_flag
    FROM detections
),
flagged_locations AS (
    SELECT *,
        CASE
            WHEN row_number() OVER (
                PARTITION BY geographical_location_oid ORDER BY geographical_location DESC NULLS FIRST) = 1 THEN 'Y'
            WHEN count(*) OVER (PARTITION BY geographical_location_oid, geographical_location) > 1 THEN 'X'
            ELSE 'N'
        END AS valid_flag
    FROM locations
),
valid_detections AS (SELECT * EXCLUDE (valid_flag) FROM flagged_detections WHERE valid_flag = 'Y'),
valid_locations AS (SELECT * EXCLUDE (valid_flag) FROM flagged_locations WHERE valid_flag = 'Y'),
location_names AS (
    SELECT geographical_location_oid AS location_id, geographical_location AS location_name, true AS is_named
    FROM valid_locations
),
current_cameras AS (
    SELECT video_camera_oid AS camera_id, registered_at, geographical_location_oid AS registered_location_oid,
        camera_model AS model, true AS is_registered
    FROM cameras
    QUALIFY row_number() OVER (
        PARTITION BY video_camera_oid
        ORDER BY registered_at DESC NULLS FIRST, geographical_location_oid DESC NULLS FIRST,
            camera_model DESC NULLS FIRST) = 1
),
latest_updates AS (
    SELECT geographical_location_oid AS updated_id, geographical_location AS updated_name, updated_at, update_id
    FROM location_updates
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY updated_at DESC, update_id DESC) = 1
),
ods AS (
    SELECT valid_detections.*, if(is_named, location_name, 'not found') AS geographical_location
    FROM valid_detections LEFT JOIN location_names ON geographical_location_oid IS NOT DISTINCT FROM location_id
),
pair_counts AS (SELECT geographical_location, item_name, count(*) AS count FROM ods GROUP BY ALL),
named_feed AS (
    SELECT detection_feed.*, if(is_named, location_name, 'not found') AS geographical_location
    FROM detection_feed LEFT JOIN location_names ON geographical_location_oid IS NOT DISTINCT FROM location_id
),
export_lines AS (
    SELECT line_id, file_name, string_split(line_text, ',') AS fields
    FROM detection_lines
    WHERE line_no <> 1 AND len(string_split(line_text, ',')) = 8
)
