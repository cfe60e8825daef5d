-- Purchases per user, records with a null user or purchase ignored.
SELECT user_key, count(*)::BIGINT AS purchases
FROM (SELECT DISTINCT topic_part, log_offset, user_key FROM purchases WHERE user_key IS NOT NULL AND purchase IS NOT NULL)
GROUP BY user_key
