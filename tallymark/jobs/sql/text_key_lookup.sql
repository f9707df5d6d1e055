SELECT fields[1] AS location_key, if(is_named, location_name, 'not found') AS geographical_location,
    count(*) AS line_count
FROM export_lines LEFT JOIN location_names ON fields[1] = coalesce(location_id::VARCHAR, 'null')
GROUP BY ALL
