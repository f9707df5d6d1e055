SELECT ['pair', 'location', 'item', 'total'][grouping(geographical_location, item_name) + 1] AS level,
    geographical_location, item_name, count(*) AS count, count(DISTINCT video_camera_oid) AS camera_count
FROM ods
GROUP BY CUBE (geographical_location, item_name)
HAVING count(*) > 0
