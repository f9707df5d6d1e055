SELECT geographical_location_oid, geographical_location, count(*) AS count, count(DISTINCT item_name) AS item_count
FROM ods
GROUP BY ALL
