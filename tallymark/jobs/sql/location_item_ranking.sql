SELECT *,
    row_number() OVER (ORDER BY count DESC, geographical_location NULLS LAST, item_name NULLS LAST) AS rank,
    row_number() OVER (ORDER BY count, geographical_location NULLS LAST, item_name NULLS LAST) AS rank_ascending
FROM pair_counts
