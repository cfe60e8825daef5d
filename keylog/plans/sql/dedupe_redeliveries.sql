-- Per message id: its first record in log order and the number of records carrying it.
WITH recs AS (SELECT DISTINCT msg_id, topic_part, log_offset, append_ts, acct_key, payload FROM txn_log)
SELECT msg_id, topic_part, log_offset, append_ts, acct_key, payload,
       count(*) OVER (PARTITION BY msg_id)::BIGINT AS copies
FROM recs QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY append_ts, topic_part, log_offset) = 1
