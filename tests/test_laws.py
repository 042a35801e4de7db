"""Laws of queries without reference SQL, checked on the sf0.001 tables."""

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hourtally import jobs
from hourtally.tables import read_table


def _root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_sketch_percentiles_within_one_percent_rank(spark, data_dir):
    root = _root(data_dir)
    values = defaultdict(list)
    for r in read_table(spark, root, "transactions").where(F.col("spend").isNotNull()).collect():
        values[r.user_id].append(float(r.spend))
    got = jobs.spend_percentiles_sketch(spark, root).collect()
    assert {(r.user_id, r.p) for r in got} == {(u, p) for u in values for p in (0.5, 0.9, 0.99)}
    for r in got:
        v = sorted(values[r.user_id])
        n = len(v)
        lo = max(1, math.floor(r.p * n - 0.01 * n))
        hi = min(n, math.ceil(r.p * n + 0.01 * n))
        assert v[lo - 1] <= r.value <= v[hi - 1], (r.user_id, r.p)


def test_encoded_messages_decode_to_the_same_rows(spark, data_dir):
    root = _root(data_dir)
    encoded = jobs.json_encode_transactions(spark, root)
    msgs = encoded.select(F.monotonically_increasing_id().alias("message_id"), F.lit("t").alias("topic"),
                          F.lit(None).cast("timestamp").alias("publish_ts"), F.col("message").alias("payload"))
    from hourtally.sources import messages
    back = Counter((r.user_id, r.ts_s, r.spend) for r in messages.decode_messages(msgs).collect())
    tx = read_table(spark, root, "transactions").where(F.col("ts_s").isNotNull() & F.col("spend").isNotNull())
    assert back == Counter((r.user_id, r.ts_s, r.spend) for r in tx.collect())
    assert encoded.count() == sum(back.values())


def test_generation_like_observed(spark, data_dir):
    root = _root(data_dir)
    rows = jobs.generate_spend_like_observed(spark, root).collect()
    observed = {r.user_id for r in jobs.estimate_user_scale(spark, root).where("observed_scale > 0").collect()}
    assert rows and {r.user_id for r in rows} <= observed
    assert all(jobs.LOAD_FROM_S <= r.ts_s <= jobs.LOAD_TO_S and 20 <= r.spend <= 100 for r in rows)
