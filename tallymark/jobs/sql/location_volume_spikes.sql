WITH daily AS (
    SELECT geographical_location_oid, timestamp_detected::DATE AS day, count(*) AS count
    FROM valid_detections
    WHERE timestamp_detected IS NOT NULL
    GROUP BY ALL
)
SELECT daily.*, sum(earlier.count)::BIGINT AS previous_count, count(*)::INTEGER AS active_days
FROM daily
JOIN daily AS earlier
    ON earlier.geographical_location_oid IS NOT DISTINCT FROM daily.geographical_location_oid
    AND earlier.day BETWEEN daily.day - 7 AND daily.day - 1
GROUP BY daily.geographical_location_oid, daily.day, daily.count
HAVING daily.count >= 20 AND active_days >= 3 AND daily.count * active_days > 3 * previous_count
