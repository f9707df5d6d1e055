WITH presence AS (
    SELECT DISTINCT (video_camera_oid, date_trunc('minute', timestamp_detected)) AS scene, item_name
    FROM valid_detections
    WHERE video_camera_oid IS NOT NULL AND item_name IS NOT NULL AND timestamp_detected IS NOT NULL
),
weighed AS (SELECT *, count(*) OVER (PARTITION BY item_name) AS scenes FROM presence)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS scene_count,
    count(*) * (SELECT count(DISTINCT scene) FROM presence) / (a.scenes * b.scenes) AS lift
FROM weighed AS a JOIN weighed AS b ON a.scene = b.scene AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name, a.scenes, b.scenes
