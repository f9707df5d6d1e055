WITH checked AS (
    SELECT line_id, fields, [if(regexp_full_match(field, '[+-]?\d+'), field, NULL) FOR field IN fields] AS whole,
        if(regexp_full_match(fields[7], ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity) *'),
            trim(fields[7]), NULL) AS fraction
    FROM export_lines
)
SELECT line_id,
    coalesce(try_cast(whole[1] AS BIGINT), 0) AS geographical_location_oid,
    coalesce(try_cast(whole[2] AS BIGINT), 0) AS video_camera_oid,
    coalesce(try_cast(whole[3] AS BIGINT), 0) AS detection_oid,
    fields[4] AS item_name,
    coalesce(try_cast(whole[5] AS BIGINT), 0) AS timestamp_detected,
    coalesce(try_cast(whole[6] AS INTEGER), 0) AS frame_no,
    coalesce(try_cast(fraction AS DOUBLE), 0) AS confidence,
    lower(fields[8]) = 'true' AS verified
FROM checked
