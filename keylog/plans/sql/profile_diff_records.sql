-- Keyed changes from the profile snapshot at 2026-03-10 to the one at 2026-03-20.
WITH changes AS (
    SELECT DISTINCT topic_part, log_offset, append_ts, user_key, profile FROM profile_changes WHERE user_key IS NOT NULL
), a AS (
    SELECT user_key, profile FROM changes WHERE append_ts <= TIMESTAMPTZ '2026-03-10 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY append_ts DESC, topic_part DESC, log_offset DESC) = 1
), b AS (
    SELECT user_key, profile FROM changes WHERE append_ts <= TIMESTAMPTZ '2026-03-20 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY append_ts DESC, topic_part DESC, log_offset DESC) = 1
), j AS (
    SELECT coalesce(a.user_key, b.user_key) AS user_key, a.profile AS pa, b.profile AS pb
    FROM a FULL OUTER JOIN b ON a.user_key = b.user_key
)
SELECT user_key, pb AS profile,
       CASE WHEN pa IS NULL THEN 'insert' WHEN pb IS NULL THEN 'delete' ELSE 'update' END AS change
FROM j WHERE pa IS DISTINCT FROM pb
