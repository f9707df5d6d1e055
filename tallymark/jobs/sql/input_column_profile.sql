WITH cells AS (
    SELECT 'detections' AS table_name, column_name, cell, true AS is_row
    FROM (SELECT COLUMNS(*)::VARCHAR FROM detections) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'locations', column_name, cell, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM locations) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
expected (table_name, column_name, is_text) AS (
    VALUES ('detections', 'geographical_location_oid', false), ('detections', 'video_camera_oid', false),
        ('detections', 'detection_oid', false), ('detections', 'item_name', true),
        ('detections', 'timestamp_detected', false), ('locations', 'geographical_location_oid', false),
        ('locations', 'geographical_location', true)
)
SELECT table_name, column_name,
    count(is_row) AS row_count,
    count(is_row) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS empty_count,
    CASE WHEN is_text THEN count(*) FILTER (contains(cell, ',')) END AS comma_count,
    CASE WHEN is_text THEN coalesce(max(length(cell)), 0)::INTEGER END AS max_length
FROM expected LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
