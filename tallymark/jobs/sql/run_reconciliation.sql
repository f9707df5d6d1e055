WITH input AS (
    SELECT 'detections' AS source, valid_flag,
        EXISTS (
            SELECT 1 FROM valid_locations AS other
            WHERE other.geographical_location_oid IS NOT DISTINCT FROM own.geographical_location_oid) AS is_matched
    FROM flagged_detections AS own
    UNION ALL
    SELECT 'locations', valid_flag,
        EXISTS (
            SELECT 1 FROM valid_detections AS other
            WHERE other.geographical_location_oid IS NOT DISTINCT FROM own.geographical_location_oid)
    FROM flagged_locations AS own
)
SELECT source,
    count(valid_flag) AS input_rows,
    count(*) FILTER (valid_flag = 'Y') AS y_rows,
    count(*) FILTER (valid_flag = 'X') AS x_rows,
    count(*) FILTER (valid_flag = 'N') AS n_rows,
    count(*) FILTER (valid_flag = 'Y' AND is_matched) AS matched_rows,
    count(*) FILTER (valid_flag = 'Y' AND NOT is_matched) AS unmatched_rows
FROM (VALUES ('detections'), ('locations')) AS sources (source) LEFT JOIN input USING (source)
GROUP BY source
