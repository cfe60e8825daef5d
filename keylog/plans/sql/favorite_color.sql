-- Users per current favourite colour, zeros kept for colours that ever had a valid vote.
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
), latest AS (
    SELECT voter, color, append_ts FROM valid
    QUALIFY row_number() OVER (PARTITION BY voter ORDER BY append_ts DESC, topic_part DESC, log_offset DESC) = 1
), counts AS (
    SELECT c.color, count(l.voter)::BIGINT AS count
    FROM (SELECT DISTINCT color FROM valid) c LEFT JOIN latest l ON l.color = c.color GROUP BY c.color
)
SELECT color, count FROM counts
