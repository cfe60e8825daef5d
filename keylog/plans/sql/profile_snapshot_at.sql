-- Profile table as it stood at 2026-03-16T00:00:00Z.
WITH changes AS (
    SELECT DISTINCT topic_part, log_offset, append_ts, user_key, profile FROM profile_changes WHERE user_key IS NOT NULL
), latest AS (
    SELECT * FROM changes WHERE append_ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY append_ts DESC, topic_part DESC, log_offset DESC) = 1
)
SELECT user_key, profile, append_ts AS updated_at FROM latest WHERE profile IS NOT NULL
