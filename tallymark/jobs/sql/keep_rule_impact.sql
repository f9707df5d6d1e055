WITH kept AS (
    SELECT 'first' AS keep_rule, geographical_location_oid, item_name FROM valid_detections
    UNION ALL
    SELECT 'last', geographical_location_oid, item_name
    FROM detections
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY geographical_location_oid DESC NULLS FIRST, video_camera_oid DESC NULLS FIRST,
            item_name DESC NULLS FIRST, timestamp_detected DESC NULLS FIRST) = 1
)
SELECT if(is_named, location_name, 'not found') AS geographical_location, item_name,
    count(*) FILTER (keep_rule = 'first') AS first_count,
    count(*) FILTER (keep_rule = 'last') AS last_count,
    last_count - first_count AS count_change
FROM kept LEFT JOIN location_names ON geographical_location_oid IS NOT DISTINCT FROM location_id
GROUP BY 1, 2
HAVING first_count <> last_count
