SELECT * FROM ods
