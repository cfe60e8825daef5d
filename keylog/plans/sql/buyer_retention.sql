-- Per week of sign-up (its Monday) and week since then: users who signed up, and those who bought.
WITH signups AS (
    SELECT user_key, min(epoch_us(append_ts)) AS since FROM profile_changes
    WHERE user_key IS NOT NULL AND profile IS NOT NULL GROUP BY user_key
), cohorts AS (
    SELECT *, CAST(date_trunc('week', make_timestamp(since)) AS DATE) AS cohort FROM signups
)
SELECT c.cohort, ((epoch_us(p.append_ts) - c.since) // 604800000000)::INTEGER AS week,
       any_value(u.users)::BIGINT AS users, count(DISTINCT c.user_key)::BIGINT AS buyers
FROM purchases p JOIN cohorts c ON p.user_key = c.user_key AND epoch_us(p.append_ts) >= c.since
JOIN (SELECT cohort, count(*) AS users FROM cohorts GROUP BY cohort) u ON u.cohort = c.cohort
WHERE p.purchase IS NOT NULL
GROUP BY 1, 2
