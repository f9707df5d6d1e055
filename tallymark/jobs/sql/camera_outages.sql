WITH records AS (
    SELECT video_camera_oid, timestamp_detected AS silent_from,
        lead(timestamp_detected) OVER (PARTITION BY video_camera_oid ORDER BY timestamp_detected) AS next_record,
        max(timestamp_detected) OVER () AS as_of,
        count(*) OVER camera / count(DISTINCT timestamp_detected::DATE) OVER camera AS records_per_active_day
    FROM detections
    WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL
    WINDOW camera AS (PARTITION BY video_camera_oid)
)
SELECT video_camera_oid, silent_from, coalesce(next_record, as_of) AS silent_until,
    date_diff('microsecond', silent_from, silent_until) / 1e6 / 3600 AS silent_hours, next_record IS NULL AS is_open,
    silent_until > silent_from + INTERVAL 365 DAY AS suspected_reset, records_per_active_day
FROM records
WHERE silent_until > silent_from + INTERVAL 72 HOUR
