SELECT coalesce(location_id, updated_id) AS geographical_location_oid,
    if(update_id IS NULL, location_name, updated_name) AS geographical_location, update_id AS last_update_id
FROM location_names FULL JOIN latest_updates ON location_id IS NOT DISTINCT FROM updated_id
