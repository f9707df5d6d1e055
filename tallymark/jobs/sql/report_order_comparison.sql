WITH ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY count DESC, geographical_location NULLS LAST, item_name NULLS LAST) AS as_number,
        row_number() OVER (
            ORDER BY count::VARCHAR DESC, geographical_location NULLS LAST, item_name NULLS LAST) AS as_text
    FROM pair_counts
)
SELECT geographical_location, item_name, count, if(as_number <= 10, as_number, NULL)::INTEGER AS rank,
    if(as_text <= 10, as_text, NULL)::INTEGER AS text_order_rank
FROM ranked
WHERE as_number <= 10 OR as_text <= 10
