SELECT geographical_location_oid, date_trunc('hour', timestamp_detected) AS hour_start, count(*) AS delivery_count,
    count(DISTINCT detection_oid) AS detection_count
FROM detection_feed
WHERE timestamp_detected >= received_at - INTERVAL 24 HOUR
GROUP BY ALL
