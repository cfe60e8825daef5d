-- Each line record's distinct words: how often they occur in it, and their share of its tokens times ln(lines / lines with the word).
WITH lines AS (
    SELECT DISTINCT topic_part, log_offset, append_ts, line FROM text_lines WHERE line IS NOT NULL
), folded AS (
    SELECT topic_part, log_offset, append_ts,
           lower(regexp_replace(replace(line, 'İ', 'i̇'), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS l
    FROM lines
), split AS (
    SELECT topic_part, log_offset, append_ts,
           CASE WHEN length(l) > 0 AND rtrim(l, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(l, ' '), ' ') END AS ts
    FROM folded
), tokens AS (
    SELECT topic_part, log_offset, len(ts) AS t, unnest(ts) AS word FROM split WHERE len(ts) > 0
), counts AS (
    SELECT word, topic_part, log_offset, t, count(*)::BIGINT AS occurrences FROM tokens GROUP BY ALL
), spread AS (
    SELECT word, count(*) AS n FROM counts GROUP BY word
)
SELECT word, topic_part, log_offset, occurrences,
       occurrences / t * ln((SELECT count(*) FROM split WHERE len(ts) > 0) / n) AS weight
FROM counts JOIN spread USING (word)
