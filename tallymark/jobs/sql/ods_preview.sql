SELECT * FROM ods ORDER BY timestamp_detected NULLS LAST, detection_oid NULLS LAST LIMIT 20
