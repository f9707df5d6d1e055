SELECT geographical_location_oid, date_trunc('hour', received_at) AS arrival_hour, count(*) AS delivery_count,
    count(*) FILTER (timestamp_detected < received_at - INTERVAL 24 HOUR) AS late_count,
    count(*) FILTER (timestamp_detected IS NULL) AS untimed_count
FROM detection_feed
GROUP BY ALL
