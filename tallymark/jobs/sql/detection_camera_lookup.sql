SELECT detections.*, camera_id AS video_camera_oid_joined, registered_at,
    registered_location_oid AS geographical_location_oid_joined, if(is_registered, model, 'not found') AS camera_model
FROM detections LEFT JOIN current_cameras ON video_camera_oid IS NOT DISTINCT FROM camera_id
