WITH counts AS (
    SELECT date_trunc('week', timestamp_detected)::DATE AS week_start, geographical_location, item_name,
        count(*) AS count
    FROM ods
    WHERE timestamp_detected IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY week_start ORDER BY count DESC, geographical_location NULLS LAST, item_name NULLS LAST) AS rank
    FROM counts
)
SELECT ranked.*, earlier.rank AS previous_rank, earlier.rank - ranked.rank AS rank_change
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.week_start = ranked.week_start - 7
    AND earlier.geographical_location IS NOT DISTINCT FROM ranked.geographical_location
    AND earlier.item_name IS NOT DISTINCT FROM ranked.item_name
