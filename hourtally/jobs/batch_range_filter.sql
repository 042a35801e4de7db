SELECT user_id, ts_s, spend, ingest_ts, source FROM transactions WHERE ts_s > 1749083400 AND ts_s < 1750422600
