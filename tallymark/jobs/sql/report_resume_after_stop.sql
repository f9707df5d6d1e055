SELECT *,
    row_number() OVER (ORDER BY count DESC, geographical_location NULLS LAST, item_name NULLS LAST)::INTEGER AS rank
FROM pair_counts
QUALIFY rank <= 10
