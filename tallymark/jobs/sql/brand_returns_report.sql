WITH valid_lines AS (
    SELECT l_partkey, l_returnflag
    FROM lineitem
    QUALIFY row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_shipdate NULLS LAST, l_partkey NULLS LAST, l_returnflag NULLS LAST) = 1
),
counts AS (
    SELECT if(p_partkey IS NULL, 'not found', part.p_brand) AS p_brand, l_returnflag, count(*) AS count
    FROM valid_lines LEFT JOIN part ON l_partkey = p_partkey
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (ORDER BY count DESC, p_brand NULLS LAST, l_returnflag NULLS LAST)::INTEGER AS rank
FROM counts
QUALIFY rank <= 10
