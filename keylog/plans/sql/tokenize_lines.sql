-- Tokens of every line record with their 0-based positions.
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
    SELECT topic_part, log_offset, append_ts, unnest(range(len(ts)))::INTEGER AS pos, unnest(ts) AS token
    FROM split
)
SELECT topic_part, log_offset, pos, token FROM tokens
