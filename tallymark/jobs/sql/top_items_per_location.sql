SELECT *,
    row_number() OVER (PARTITION BY geographical_location ORDER BY count DESC, item_name NULLS LAST)::INTEGER AS rank
FROM pair_counts
QUALIFY rank <= 10
