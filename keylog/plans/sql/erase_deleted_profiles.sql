-- Every purchase with the profile live when it arrived, unless its user has deleted that since.
WITH changes AS (
    SELECT DISTINCT topic_part, log_offset, append_ts, user_key, profile FROM profile_changes WHERE user_key IS NOT NULL
), buys AS (
    SELECT DISTINCT topic_part, log_offset, append_ts, user_key, purchase FROM purchases
    WHERE user_key IS NOT NULL AND purchase IS NOT NULL
), merged AS (
    SELECT append_ts, 0 AS kind, topic_part, log_offset, user_key, profile, NULL::VARCHAR AS purchase FROM changes
    UNION ALL
    SELECT append_ts, 1 AS kind, topic_part, log_offset, user_key, NULL::VARCHAR AS profile, purchase FROM buys
), asof_rows AS (
    SELECT *, last_value(CASE WHEN kind = 0 THEN {'p': profile, 't': append_ts, 'part': topic_part, 'o': log_offset} END IGNORE NULLS)
              OVER (PARTITION BY user_key ORDER BY append_ts, kind, topic_part, log_offset ROWS UNBOUNDED PRECEDING) AS prior
    FROM merged
), marked AS (
    SELECT *, prior.p IS NOT NULL AND EXISTS (
               SELECT 1 FROM changes d WHERE d.user_key = a.user_key AND d.profile IS NULL
                 AND (d.append_ts, d.topic_part, d.log_offset) > (a.prior.t, a.prior.part, a.prior.o)) AS erased
    FROM asof_rows a WHERE kind = 1
)
SELECT topic_part, log_offset, user_key,
       CASE WHEN prior.p IS NOT NULL AND NOT erased THEN 'Purchase=' || purchase || ',UserInfo=[' || prior.p || ']'
            ELSE 'Purchase=' || purchase || ',UserInfo=null' END AS enriched, erased
FROM marked
