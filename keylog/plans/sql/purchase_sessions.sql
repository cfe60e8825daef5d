-- Purchases of each user grouped into sessions, with a new one after more than 24 hours without a purchase.
WITH bought AS (
    SELECT DISTINCT topic_part, log_offset, append_ts, user_key FROM purchases WHERE user_key IS NOT NULL AND purchase IS NOT NULL
), spaced AS (
    SELECT *, epoch_us(append_ts) - epoch_us(lag(append_ts) OVER w) AS away FROM bought
    WINDOW w AS (PARTITION BY user_key ORDER BY append_ts, topic_part, log_offset)
), numbered AS (
    SELECT *, sum(CASE WHEN away <= 86400000000 THEN 0 ELSE 1 END) OVER w AS session FROM spaced
    WINDOW w AS (PARTITION BY user_key ORDER BY append_ts, topic_part, log_offset ROWS UNBOUNDED PRECEDING)
)
SELECT user_key, session::BIGINT AS session, min(append_ts) AS from_ts, max(append_ts) AS to_ts, count(*)::BIGINT AS purchases,
       max(CASE WHEN away > 86400000000 THEN away END) // 1000 AS away_ms
FROM numbered GROUP BY user_key, session
