SELECT poll_id, pos, log_id, make_timestamp(date * 1000000) AS listed_at FROM listed_entries
