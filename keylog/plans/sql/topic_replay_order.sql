-- Purchase records numbered 1.. in log order.
SELECT topic_part, log_offset, row_number() OVER (ORDER BY append_ts, topic_part, log_offset)::BIGINT AS seq
FROM (SELECT DISTINCT topic_part, log_offset, append_ts FROM purchases)
