SELECT * FROM valid_detections
