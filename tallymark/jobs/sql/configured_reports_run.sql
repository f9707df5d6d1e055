WITH reports AS (
    SELECT 'top_items' AS report_name, item_name, count(*) AS count,
        row_number() OVER (ORDER BY count(*) DESC, item_name NULLS LAST) AS position
    FROM ods GROUP BY item_name
    UNION ALL BY NAME
    SELECT 'quiet_locations' AS report_name, geographical_location, count(*) AS count,
        row_number() OVER (ORDER BY count(*), geographical_location NULLS LAST) AS position
    FROM ods GROUP BY geographical_location
    UNION ALL BY NAME
    SELECT 'top_camera_items' AS report_name, video_camera_oid, item_name, count(*) AS count,
        row_number() OVER (ORDER BY count(*) DESC, video_camera_oid NULLS LAST, item_name NULLS LAST) AS position
    FROM ods GROUP BY video_camera_oid, item_name
)
SELECT report_name, position::INTEGER AS rank, geographical_location, video_camera_oid, item_name, count
FROM reports
WHERE position <= 10
