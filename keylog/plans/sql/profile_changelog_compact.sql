-- Last record per user, tombstones kept.
WITH changes AS (
    SELECT DISTINCT topic_part, log_offset, append_ts, user_key, profile FROM profile_changes WHERE user_key IS NOT NULL
)
SELECT user_key, topic_part, log_offset, append_ts, profile FROM changes
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY append_ts DESC, topic_part DESC, log_offset DESC) = 1
