WITH RECURSIVE spokes AS (
    SELECT DISTINCT detection_oid AS id,
        min(detection_oid) OVER (PARTITION BY video_camera_oid, item_name, timestamp_detected) AS hub
    FROM detections
    WHERE video_camera_oid IS NOT NULL AND item_name IS NOT NULL AND timestamp_detected IS NOT NULL
    QUALIFY id <> hub
),
links AS (SELECT id, hub AS other FROM spokes UNION ALL SELECT hub, id FROM spokes),
reached (origin, id) AS (
    SELECT hub, hub FROM spokes WHERE hub NOT IN (SELECT id FROM spokes)
    UNION
    SELECT origin, other FROM reached JOIN links USING (id) WHERE other > origin
),
members AS (SELECT id AS detection_oid, min(origin) AS cluster_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM members
