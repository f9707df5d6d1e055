WITH rates AS (
    SELECT video_camera_oid,
        count(*) AS row_count,
        count(*) FILTER (valid_flag = 'X') AS x_rows,
        count(*) FILTER (valid_flag = 'N') AS n_rows,
        (x_rows + n_rows) / row_count AS duplicate_rate
    FROM flagged_detections
    GROUP BY video_camera_oid
)
SELECT *, row_number() OVER (ORDER BY duplicate_rate DESC, row_count DESC, video_camera_oid NULLS LAST) AS rank
FROM rates
