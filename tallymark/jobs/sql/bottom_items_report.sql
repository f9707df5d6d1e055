SELECT geographical_location, item_name,
    row_number() OVER (ORDER BY count, geographical_location NULLS LAST, item_name NULLS LAST)::INTEGER AS rank
FROM pair_counts
QUALIFY rank <= 10
