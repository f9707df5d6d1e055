SELECT geographical_location_oid, item_name, count(*) AS approx_count
FROM detections
GROUP BY geographical_location_oid, item_name
HAVING count(*) > 0.002 * (SELECT count(*) FROM detections)
