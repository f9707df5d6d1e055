WITH RECURSIVE known_names AS (
    SELECT geographical_location_oid AS id, geographical_location AS name FROM locations WHERE id IS NOT NULL
    UNION ALL
    SELECT geographical_location_oid AS id, geographical_location FROM location_updates WHERE id IS NOT NULL
),
spokes AS (SELECT DISTINCT id, min(id) OVER (PARTITION BY name) AS hub FROM known_names WHERE name <> ''),
links AS (SELECT id, hub AS other FROM spokes UNION ALL SELECT hub, id FROM spokes),
reached (origin, id) AS (
    SELECT id, id FROM known_names
    UNION
    SELECT origin, other FROM reached JOIN links USING (id) WHERE other > origin
),
members AS (SELECT id AS geographical_location_oid, min(origin) AS cluster_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM members
