SELECT *, row_number() OVER (ORDER BY timestamp_detected NULLS LAST, detection_oid NULLS LAST) AS rank
FROM valid_detections
