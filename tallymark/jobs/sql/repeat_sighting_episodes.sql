WITH marked AS (
    SELECT video_camera_oid, item_name, timestamp_detected,
        timestamp_detected > lag(timestamp_detected) OVER (
            PARTITION BY video_camera_oid, item_name ORDER BY timestamp_detected) + INTERVAL 30 SECOND AS after_gap
    FROM valid_detections
    WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (
            PARTITION BY video_camera_oid, item_name ORDER BY timestamp_detected) AS episode
    FROM marked
)
SELECT video_camera_oid, item_name, min(timestamp_detected) AS started_at, max(timestamp_detected) AS ended_at,
    count(*) AS detection_count
FROM numbered
GROUP BY video_camera_oid, item_name, episode
