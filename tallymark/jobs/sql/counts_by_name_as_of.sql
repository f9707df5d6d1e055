WITH named AS (
    SELECT if(update_id IS NULL, ods.geographical_location, earlier.geographical_location) AS name, item_name
    FROM ods
    LEFT JOIN location_updates AS earlier
        ON earlier.geographical_location_oid IS NOT DISTINCT FROM ods.geographical_location_oid
        AND updated_at <= timestamp_detected
    QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT name AS geographical_location, item_name, count(*) AS count FROM named GROUP BY ALL
