WITH counts AS (
    SELECT timestamp_detected::DATE AS day, geographical_location, item_name, count(*) AS count
    FROM ods
    WHERE timestamp_detected IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (
        PARTITION BY day ORDER BY count DESC, geographical_location NULLS LAST, item_name NULLS LAST)::INTEGER AS rank
FROM counts
QUALIFY rank <= 10
