WITH versions AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM valid_locations
    UNION ALL
    SELECT geographical_location_oid, geographical_location, updated_at
    FROM location_updates
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geographical_location_oid, updated_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT *
    FROM versions
    WINDOW all_versions AS (PARTITION BY geographical_location_oid ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER all_versions = 1
        OR lag(geographical_location) OVER all_versions IS DISTINCT FROM geographical_location
)
SELECT geographical_location_oid, (row_number() OVER timeline)::INTEGER AS version_no, geographical_location,
    valid_from, lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY geographical_location_oid ORDER BY valid_from NULLS FIRST)
