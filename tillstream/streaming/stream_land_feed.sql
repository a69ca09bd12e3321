-- Every message of the topic once, as received.
SELECT DISTINCT "partition", "offset", broker_time, msg_key, value FROM pos_feed
