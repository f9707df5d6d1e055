WITH timed AS (
    SELECT video_camera_oid, date_diff('microsecond', received_at, timestamp_detected) / 1e6 AS seconds_ahead
    FROM detection_feed
    WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL
)
SELECT video_camera_oid, count(*) AS delivery_count, count(*) FILTER (seconds_ahead > 5) AS ahead_count,
    max(seconds_ahead) FILTER (seconds_ahead > 5) AS max_seconds_ahead,
    count(*) FILTER (seconds_ahead < -365 * 86400) AS reset_count,
    if(is_registered, model, 'not found') AS camera_model
FROM timed LEFT JOIN current_cameras ON video_camera_oid = camera_id
GROUP BY ALL
HAVING ahead_count + reset_count > 0
