SELECT named_feed.* EXCLUDE (received_at), if(is_registered, model, 'not found') AS camera_model
FROM named_feed LEFT JOIN current_cameras ON video_camera_oid IS NOT DISTINCT FROM camera_id
