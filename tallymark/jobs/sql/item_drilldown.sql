SELECT geographical_location, timestamp_detected, video_camera_oid, detection_oid FROM ods WHERE item_name = 'car'
