SELECT ts_s, spend FROM transactions WHERE user_id = 'u5' AND ts_s >= 1749083400 AND ts_s < 1750422600
