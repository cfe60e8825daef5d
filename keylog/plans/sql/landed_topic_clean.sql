-- The transaction topic with rewritten copies removed.
SELECT DISTINCT msg_id, topic_part, log_offset, append_ts, acct_key, payload FROM txn_log
