SELECT coalesce(location_id, updated_id) AS geographical_location_oid,
    if(update_id IS NULL, location_name, updated_name) AS geographical_location,
    updated_at,
    CASE
        WHEN is_named IS NULL THEN 'inserted'
        WHEN geographical_location IS DISTINCT FROM location_name THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM location_names FULL JOIN latest_updates ON location_id IS NOT DISTINCT FROM updated_id
