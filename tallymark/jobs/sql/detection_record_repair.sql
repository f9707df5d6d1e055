WITH agreed AS (
    SELECT detection_oid,
        if(count(DISTINCT geographical_location_oid) = 1, min(geographical_location_oid), NULL) AS agreed_location,
        if(count(DISTINCT video_camera_oid) = 1, min(video_camera_oid), NULL) AS agreed_camera,
        if(count(DISTINCT item_name) = 1, min(item_name), NULL) AS agreed_item
    FROM detections
    GROUP BY detection_oid
)
SELECT coalesce(own.geographical_location_oid, agreed_location, registered_location_oid) AS geographical_location_oid,
    coalesce(own.video_camera_oid, agreed_camera) AS video_camera_oid, detection_oid,
    coalesce(own.item_name, agreed_item) AS item_name, timestamp_detected,
    CASE
        WHEN own.geographical_location_oid IS NOT NULL THEN 'own'
        WHEN agreed_location IS NOT NULL THEN 'duplicate'
        WHEN registered_location_oid IS NOT NULL THEN 'master'
        ELSE 'missing'
    END AS location_source,
    if(own.video_camera_oid IS NULL, if(agreed_camera IS NULL, 'missing', 'duplicate'), 'own') AS camera_source,
    if(own.item_name IS NULL, if(agreed_item IS NULL, 'missing', 'duplicate'), 'own') AS item_source
FROM valid_detections AS own
LEFT JOIN agreed USING (detection_oid)
LEFT JOIN current_cameras ON camera_id = coalesce(own.video_camera_oid, agreed_camera)
