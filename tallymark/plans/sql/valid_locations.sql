SELECT * FROM valid_locations
