WITH spellings AS (
    SELECT item_name,
        translate(trim(regexp_replace(item_name, '[ \t]+', ' ', 'g'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal_form,
        count(*) AS count
    FROM valid_detections
    WHERE item_name IS NOT NULL
    GROUP BY item_name
)
SELECT *, first_value(item_name) OVER (PARTITION BY normal_form ORDER BY count DESC, item_name) AS preferred_name
FROM spellings
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
