SELECT * FROM flagged_detections
