WITH activity AS (
    SELECT location_id, location_name, count(is_detection) AS detection_count
    FROM location_names
    LEFT JOIN (SELECT *, true AS is_detection FROM valid_detections)
        ON location_id IS NOT DISTINCT FROM geographical_location_oid
    GROUP BY ALL
)
SELECT location_id AS geographical_location_oid, location_name AS geographical_location,
    count(*) OVER (PARTITION BY location_name) AS id_count, detection_count,
    sum(detection_count) OVER (PARTITION BY location_name)::BIGINT AS name_detection_count
FROM activity
QUALIFY id_count > 1
