WITH field_values AS (
    SELECT file_name, unnest(fields) AS text,
        unnest(['geographical_location_oid', 'video_camera_oid', 'detection_oid', 'item_name', 'timestamp_detected',
            'frame_no', 'confidence', 'verified']) AS field_name
    FROM export_lines
)
SELECT file_name, field_name, count(*) AS value_count,
    count(*) FILTER (NOT CASE field_name
        WHEN 'confidence' THEN regexp_full_match(text, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity) *')
        WHEN 'verified' THEN lower(text) IN ('true', 'false')
        WHEN 'frame_no' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
        ELSE regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
    END) AS default_count
FROM field_values
WHERE field_name <> 'item_name'
GROUP BY file_name, field_name
