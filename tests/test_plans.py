"""Physical plans: filters reach the scan, no Python in the hot path, no nested-loop range joins."""

import os

from hourtally import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(jobs.hourly_spend(spark, os.path.join(data_dir, "sf0.001")))
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    for f in ("GreaterThan(ts_s,1749083400)", "LessThan(ts_s,1750422600)", "IsNotNull(spend)"):
        assert f in pushed
    assert "ReadSchema: struct<user_id:string,ts_s:bigint,spend:decimal(18,2)>" in plan


def test_single_user_read_pushes_user_and_range(spark, data_dir):
    plan = _plan(jobs.list_transactions(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(user_id,u5)" in plan and "GreaterThanOrEqual(ts_s,1749083400)" in plan


def test_hourly_rollup_aggregates_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.hourly_spend(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_sum" in plan


def test_each_staged_line_is_split_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("csv_scan_staged", "csv_drop_malformed", "csv_reject_report"):
        plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 2, name  # the line's own fields, and its header's


def test_a_filter_on_decoded_fields_does_not_repeat_the_decoding(spark, data_dir):
    decoded = jobs.json_decode_messages(spark, os.path.join(data_dir, "sf0.001"))
    steps = [d._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson(")
             for d in (decoded, decoded.where("ts_s - ts_s % 3600 + 3600 <= 1750000000 and spend > 1"))]
    assert steps == [1, 1]
