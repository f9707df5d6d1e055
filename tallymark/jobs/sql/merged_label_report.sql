WITH merged AS (
    SELECT geographical_location,
        translate(trim(regexp_replace(item_name, '[ \t]+', ' ', 'g'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal_form,
        count(*) AS count
    FROM ods
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (ORDER BY count DESC, geographical_location NULLS LAST, normal_form NULLS LAST)::INTEGER AS rank
FROM merged
QUALIFY rank <= 10
