SELECT * FROM flagged_locations
