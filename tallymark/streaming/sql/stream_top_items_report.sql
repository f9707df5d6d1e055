WITH kept AS (
    SELECT *
    FROM named_feed
    QUALIFY row_number() OVER (
        PARTITION BY detection_oid
        ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST, video_camera_oid NULLS LAST,
            item_name NULLS LAST) = 1
)
SELECT geographical_location, item_name, count(*) AS count,
    row_number() OVER (ORDER BY count(*) DESC, geographical_location NULLS LAST, item_name NULLS LAST)::INTEGER AS rank
FROM kept
GROUP BY geographical_location, item_name
QUALIFY rank <= 10
