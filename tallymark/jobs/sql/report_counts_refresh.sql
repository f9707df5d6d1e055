-- Every state is rebuilt from all its records and compared with the state before it.
WITH states AS (
    SELECT DISTINCT batch_no AS state_batch, unnest([true, false]) AS is_after FROM detection_feed
),
kept AS (
    SELECT state_batch, is_after, geographical_location_oid, item_name
    FROM states
    JOIN (SELECT * FROM detections UNION ALL BY NAME SELECT * FROM detection_feed)
        ON batch_no IS NULL OR batch_no < state_batch OR (is_after AND batch_no = state_batch)
    QUALIFY row_number() OVER (
        PARTITION BY state_batch, is_after, detection_oid
        ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST, video_camera_oid NULLS LAST,
            item_name NULLS LAST) = 1
)
SELECT state_batch AS batch_no, if(is_named, location_name, 'not found') AS geographical_location, item_name,
    count(*) FILTER (is_after) AS count, sum(if(is_after, 1, -1))::BIGINT AS count_change
FROM kept LEFT JOIN location_names ON geographical_location_oid IS NOT DISTINCT FROM location_id
GROUP BY 1, 2, 3
HAVING count_change <> 0
