WITH counts AS (
    SELECT key_column, key_value, count(*) AS row_count
    FROM detections
    UNPIVOT INCLUDE NULLS (key_value FOR key_column IN (geographical_location_oid, video_camera_oid, detection_oid))
    GROUP BY ALL
)
SELECT key_column,
    row_number() OVER (PARTITION BY key_column ORDER BY row_count DESC, key_value NULLS LAST)::INTEGER AS rank,
    key_value,
    row_count,
    row_count / sum(row_count) OVER (PARTITION BY key_column) AS share,
    row_count / avg(row_count) OVER (PARTITION BY key_column) AS skew_factor
FROM counts
QUALIFY rank <= 10
