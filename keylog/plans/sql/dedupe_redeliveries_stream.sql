-- Per message id: the values of its first record in log order.
WITH recs AS (SELECT DISTINCT msg_id, topic_part, log_offset, append_ts, acct_key, payload FROM txn_log)
SELECT msg_id, topic_part, log_offset, append_ts, acct_key, payload
FROM recs QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY append_ts, topic_part, log_offset) = 1
