WITH complete AS (
    SELECT *, row_number() OVER () AS row_no,
        count(*) OVER (PARTITION BY geographical_location_oid, video_camera_oid) AS detection_count
    FROM valid_detections
    WHERE geographical_location_oid IS NOT NULL AND video_camera_oid IS NOT NULL AND item_name IS NOT NULL
        AND timestamp_detected IS NOT NULL
)
SELECT geographical_location_oid, own.video_camera_oid, other.video_camera_oid AS other_camera_oid,
    count(DISTINCT own.row_no) AS echoed_count, own.detection_count, echoed_count / own.detection_count AS overlap_share
FROM complete AS own JOIN complete AS other USING (geographical_location_oid, item_name)
WHERE own.video_camera_oid <> other.video_camera_oid
    AND abs(date_diff('microsecond', own.timestamp_detected, other.timestamp_detected)) <= 5000000
GROUP BY geographical_location_oid, own.video_camera_oid, other.video_camera_oid, own.detection_count
