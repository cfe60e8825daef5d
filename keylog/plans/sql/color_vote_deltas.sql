-- Signed colour-count changes of every valid vote.
WITH recs AS (
    SELECT DISTINCT topic_part, log_offset, append_ts, vote FROM color_votes
), fielded AS (
    SELECT *, string_split(regexp_replace(vote, ',+$', ''), ',') AS fields FROM recs
), parsed AS (
    SELECT topic_part, log_offset, append_ts,
           lower(regexp_replace(replace(fields[1], 'İ', 'i̇'), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS voter0, lower(regexp_replace(replace(fields[2], 'İ', 'i̇'), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS color0,
           CASE WHEN vote IS NULL THEN 'null'
                WHEN NOT contains(vote, ',') THEN 'no_comma'
                WHEN len(fields) < 2 THEN 'malformed'
                WHEN lower(regexp_replace(replace(fields[2], 'İ', 'i̇'), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) IN ('red', 'green', 'blue') THEN 'valid'
                ELSE 'bad_color' END AS status
    FROM fielded
), votes AS (
    SELECT topic_part, log_offset, append_ts, status,
           CASE WHEN status IN ('valid', 'bad_color') THEN voter0 END AS voter,
           CASE WHEN status IN ('valid', 'bad_color') THEN color0 END AS color
    FROM parsed
), valid AS (
    SELECT topic_part, log_offset, append_ts, voter, color FROM votes WHERE status = 'valid'
), prev AS (
    SELECT *, lag(color) OVER (PARTITION BY voter ORDER BY append_ts, topic_part, log_offset) AS prev_color,
           row_number() OVER (PARTITION BY voter ORDER BY append_ts, topic_part, log_offset) AS nth
    FROM valid
), deltas AS (
    SELECT topic_part, log_offset, append_ts, 0 AS step, prev_color AS color, -1 AS delta FROM prev WHERE nth > 1
    UNION ALL
    SELECT topic_part, log_offset, append_ts, 1 AS step, color, 1 AS delta FROM prev
)
SELECT topic_part, log_offset, step::INTEGER AS step, color, delta::INTEGER AS delta FROM deltas
