-- Each profile change with the span until the user's next change.
WITH changes AS (
    SELECT DISTINCT topic_part, log_offset, append_ts, user_key, profile FROM profile_changes WHERE user_key IS NOT NULL
)
SELECT topic_part, log_offset, user_key, profile, append_ts AS valid_from,
       lead(append_ts) OVER (PARTITION BY user_key ORDER BY append_ts, topic_part, log_offset) AS valid_to
FROM changes
