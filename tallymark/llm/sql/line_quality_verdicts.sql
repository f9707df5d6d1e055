WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, md5(text) AS text_key, line_no, line,
           regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (
        SELECT doc_id, source, text, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS line_no
        FROM texts
    )
    WHERE len(line_words) > 0
), line_ends AS (
    SELECT source, text_key, normalised, string_split(normalised, ' ') AS parts, len(parts) AS n_words,
           least(greatest(n_words // 2, 4), 8) AS width, parts[1:width] AS head,
           parts[greatest(n_words - width + 1, 1):n_words] AS tail
    FROM (SELECT DISTINCT source, text_key, line_no, normalised FROM lines)
), counted_lines AS (
    SELECT source, text_key, normalised, n_words,
           count(DISTINCT text_key) OVER (PARTITION BY source, normalised) AS holders,
           greatest(count(DISTINCT text_key) OVER (PARTITION BY source, head),
                    count(DISTINCT text_key) OVER (PARTITION BY source, tail)) AS versions
    FROM line_ends
), weighed_texts AS (
    SELECT source, text_key, coalesce(sum(n_words) FILTER (versions <= 4), 0) AS own_words,
           coalesce(sum(n_words) FILTER (versions > 4 AND holders <= 4), 0) AS edited_words,
           CASE WHEN 2 * own_words < sum(n_words) THEN min(versions) FILTER (versions > 4) ELSE 1 END AS copies,
           list(DISTINCT normalised) FILTER (holders > 4) AS common
    FROM counted_lines
    GROUP BY source, text_key
), boilerplate AS (
    SELECT source AS host, common_line
    FROM (SELECT source, own_words, edited_words, copies, unnest(common) AS common_line FROM weighed_texts)
    GROUP BY source, common_line
    HAVING sum(sign(edited_words - own_words)) <= 0 OR sum(1073741824 // copies) > 4 * 1073741824::BIGINT
), judged_lines AS (
    SELECT doc_id, line, len(line_words) AS n_words, common_line IS NOT NULL AS is_boilerplate
    FROM lines LEFT JOIN boilerplate ON source IS NOT DISTINCT FROM host AND normalised = common_line
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (is_boilerplate) AS removed_lines,
           sum(n_words) FILTER (is_boilerplate) AS removed_words
    FROM judged_lines
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS passage, count(*) OVER eight AS width
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE width = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeat_totals AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeats)
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words, coalesce(removed_lines, 0) AS n_lines_removed,
           CAST(len(words) - coalesce(removed_words, 0) AS BIGINT) AS n_words_left
    FROM texts LEFT JOIN line_totals USING (doc_id) LEFT JOIN repeat_totals USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND n_words_left >= 20 AND 100 * n_words_left >= 30 * n_words AS kept,
       n_lines_removed, n_words_left
FROM measures
