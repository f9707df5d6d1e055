WITH counts AS (
    SELECT if(is_registered, model, 'not found') AS camera_model, item_name, count(*) AS count
    FROM valid_detections LEFT JOIN current_cameras ON video_camera_oid IS NOT DISTINCT FROM camera_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY count DESC, camera_model NULLS LAST, item_name NULLS LAST)::INTEGER AS rank
FROM counts
QUALIFY rank <= 10
