-- Purchases whose as-of profile differs from the final profile.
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
    SELECT *, last_value(CASE WHEN kind = 0 THEN {'p': profile} END IGNORE NULLS)
              OVER (PARTITION BY user_key ORDER BY append_ts, kind, topic_part, log_offset ROWS UNBOUNDED PRECEDING) AS prior
    FROM merged
), final AS (
    SELECT user_key, profile AS final_profile FROM changes
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY append_ts DESC, topic_part DESC, log_offset DESC) = 1
), enriched AS (
    SELECT a.topic_part, a.log_offset, a.user_key, a.purchase, a.prior, a.prior.p AS asof_profile,
           f.user_key IS NOT NULL AS has_final, f.final_profile
    FROM asof_rows a LEFT JOIN final f ON a.user_key = f.user_key
    WHERE a.kind = 1
)
SELECT topic_part, log_offset, user_key, asof_profile, final_profile
FROM enriched WHERE asof_profile IS DISTINCT FROM final_profile
