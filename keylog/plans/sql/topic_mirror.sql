-- Every purchase record once, all columns unchanged.
SELECT DISTINCT msg_id, topic_part, log_offset, append_ts, user_key, purchase FROM purchases
