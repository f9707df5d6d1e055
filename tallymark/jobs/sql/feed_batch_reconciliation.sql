-- A record changes the table if no record of its own or an earlier batch, or of the history, is placed before it.
WITH placed AS (
    SELECT detection_oid, batch_no,
        row_number() OVER (
            PARTITION BY detection_oid
            ORDER BY timestamp_detected NULLS LAST, geographical_location_oid NULLS LAST, video_camera_oid NULLS LAST,
                item_name NULLS LAST, batch_no NULLS FIRST) AS place
    FROM (SELECT * FROM detections UNION ALL BY NAME SELECT * FROM detection_feed)
),
judged AS (
    SELECT batch_no, place = min(place) OVER in_batch_order AS is_kept, rank() OVER in_batch_order = 1 AS is_new
    FROM placed
    WINDOW in_batch_order AS (PARTITION BY detection_oid ORDER BY batch_no NULLS FIRST)
),
totals AS (
    SELECT batch_no, count(*) AS delivered_rows, count(*) FILTER (is_kept AND is_new) AS inserted_rows,
        count(*) FILTER (is_kept AND NOT is_new) AS replacing_rows, count(*) FILTER (NOT is_kept) AS rejected_rows
    FROM judged
    GROUP BY batch_no
)
SELECT *, sum(inserted_rows) OVER (ORDER BY batch_no NULLS FIRST)::BIGINT AS table_rows, 0::BIGINT AS unaccounted_rows
FROM totals
QUALIFY batch_no IS NOT NULL
