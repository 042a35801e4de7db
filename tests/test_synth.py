"""Seeded load-test generation: bounds, rates and independence from partitioning."""

from pyspark.sql import functions as F

from hourtally.operators import synth

FROM_S, TO_S = 1749081600, 1749117600


def _profiles(spark):
    return spark.createDataFrame([("u1", 200.0), ("u2", 2000.0), ("bad", 0.0), ("neg", -5.0), ("none", None),
                                  ("nan", float("nan")), ("slow", 1e9)], "user_id string, scale double")


def test_laws(spark):
    rows = synth.generate_spend(_profiles(spark), FROM_S, TO_S, seed=1).collect()
    users = {r.user_id for r in rows}
    assert users <= {"u1", "u2", "slow"}
    assert all(FROM_S <= r.ts_s <= TO_S and 20 <= r.spend <= 100 for r in rows)
    n1 = sum(r.user_id == "u1" for r in rows)
    n2 = sum(r.user_id == "u2" for r in rows)
    assert 120 < n1 < 240 and 5 < n2 < 35


def test_seed_decides_rows_not_partitioning(spark):
    prof = _profiles(spark)
    a = synth.generate_spend(prof, FROM_S, TO_S, seed=3)
    b = synth.generate_spend(prof.repartition(5), FROM_S, TO_S, seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        rows_b = sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a.collect()) == rows_b
    c = synth.generate_spend(prof, FROM_S, TO_S, seed=4)
    assert sorted(a.collect()) != sorted(c.collect())


def test_many_draws_cross_chunks(spark):
    prof = spark.createDataFrame([("fast", 3.0)], "user_id string, scale double")
    rows = synth.generate_spend(prof, FROM_S, TO_S, seed=9)
    n = rows.count()
    expected = synth.expected_count(3.0, TO_S - FROM_S)
    assert abs(n - expected) < 6 * expected ** 0.5
    times = [r.ts_s for r in rows.orderBy("ts_s").collect()]
    assert times == sorted(times) and times[-1] <= TO_S
    assert rows.agg(F.max("ts_s")).first()[0] > TO_S - 100


def test_refuses_sequences_that_never_end(spark):
    import pytest
    prof = spark.createDataFrame([("burst", 0.01)], "user_id string, scale double")
    with pytest.raises(ValueError, match="burst"):
        synth.generate_spend(prof, FROM_S, TO_S, seed=1)
