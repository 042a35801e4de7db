"""Answering a whole table of (user, from, to) requests with equi-joins.

A request wants the rows of one user with ``from_s <= t < to_s``.  Joining
on the user alone and testing the range would compare every request of a
heavy user with every row of that user, so two equi-join schemes are used
instead.

Listing (rows in range): occupied time buckets form a small hierarchy --
hour, day, 32 days.  A request starts from the occupied top-level
blocks that overlap its range and descends, joining on (user, block), only
into occupied child blocks that overlap it too.  Work follows the hours
the user really has, so a request spanning decades over sparse data stays
cheap.  The request side of every join is written out, so the planner
knows its real size and broadcasts it when small.

The rows of an hour are packed into arrays first.  Requests meet these arrays
and unpack them last, so what is written and shuffled grows with the rows and
the requests, not with the answers, of which there may be many times more.

Summing: hourly sums are stacked into a pyramid whose level k holds sums over
aligned runs of 16**k hours.  The whole hours of a range split into at most 30
blocks per level, so a request joins O(log span) pre-aggregated rows; the
partial hours at either end are summed from the rows of just those two hours.  Every join is keyed on (user, ...) plus a bucket, and the
table side of each key is pre-aggregated or bounded by the bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.search import count_before
from hourtally.functions.timecols import HOUR, bucket_start, floor_div
from hourtally.schema import TOTAL
from hourtally.session import new_run_folder

# Bucket widths of the listing hierarchy, each a multiple of the previous.
# Requests start at the widest level, from a user's occupied blocks: one for each
# 32 days with a row at most, however far a stray time lies from the others.
LEVEL_WIDTHS = (HOUR, 24 * HOUR, 32 * 24 * HOUR)
# Rows in one packed array at most, so that a busy hour does not make a huge value.
PACKED_ROWS = 1000
# Tasks a core that unpack answers, so that no core waits long for the last of them.
UNPACK_TASKS = 8


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that can match: user and both bounds present, from_s < to_s."""
    return requests.where(F.col("user_id").isNotNull() & F.col("from_s").isNotNull()
                          & F.col("to_s").isNotNull() & (F.col("from_s") < F.col("to_s")))


def time_extent(table: DataFrame, time_col: str):
    """(min, max) of a time column, or None when it has no value; one small aggregate."""
    row = table.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def materialize(df: DataFrame, label: str = "index") -> DataFrame:
    """Compute ``df`` once into a fresh folder under the work folder and read it back.

    Used for the per-call indexes (occupied hours, hourly sums) and request
    candidates that several joins and the time extent read; without it each
    reader would scan and aggregate the large input again.  Read back, the
    frame carries its real file size, so the planner broadcasts it only
    under the session's broadcast threshold and shuffles it otherwise.  The
    write also cuts the lineage: a lost executor recomputes from these files.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def requested_rows(table: DataFrame, requests: DataFrame, time_col: str) -> DataFrame:
    """Rows of ``table`` whose user appears in a valid request.

    Indexes and pyramids are then built only for users someone asked about.
    The planner broadcasts the user list when its input is under the
    session's broadcast threshold.
    """
    users = valid_requests(requests).select("user_id").distinct()
    return (table.where(F.col("user_id").isNotNull() & F.col(time_col).isNotNull())
            .join(users, "user_id", "left_semi"))


def _clamped(requests: DataFrame, lo: int, hi: int) -> DataFrame:
    """Narrow each range to [lo, hi + 1); no row lies outside it, so answers are unchanged."""
    return (valid_requests(requests)
            .withColumn("_from", F.greatest(F.col("from_s"), F.lit(lo)))
            .withColumn("_to", F.least(F.col("to_s"), F.lit(hi + 1)))
            .where(F.col("_from") < F.col("_to")))


def candidate_hours(requests: DataFrame, table: DataFrame, time_col: str = "ts_s") -> DataFrame:
    """Pairs of a request and an occupied hour of its user that overlaps its range.

    ``requests`` needs request_id, user_id, from_s, to_s; the result keeps
    those columns and adds ``hour_s``.  Only hours where ``table`` has a row
    of the user are listed.

    ``requests`` is read more than once, so pass a written (or cheap) frame,
    as :func:`rows_in_ranges` does.  The occupied hours are indexed once.
    At each level the request-side
    candidates -- few per request -- are written out; under the broadcast
    threshold the planner broadcasts them, so the index is probed where it
    lies instead of being shuffled, and larger candidate sets are joined by
    shuffle.
    """
    hours = materialize(
        requested_rows(table, requests, time_col)
        .select("user_id", bucket_start(F.col(time_col), HOUR).alias("_h")).distinct(), "occupied-hours")
    req_cols = ["request_id", "user_id", "from_s", "to_s"]
    top = LEVEL_WIDTHS[-1]
    occupied = hours.groupBy("user_id").agg(F.collect_set(bucket_start(F.col("_h"), top)).alias("_tops"))
    cur = (valid_requests(requests).join(occupied, "user_id")
           .select(*req_cols, F.explode(F.filter(
               "_tops", lambda b: (b < F.col("to_s")) & (b + top > F.col("from_s")))).alias("_blk")))
    for i in range(len(LEVEL_WIDTHS) - 1, 0, -1):
        parent, child = LEVEL_WIDTHS[i], LEVEL_WIDTHS[i - 1]
        probe = materialize(cur, "range-candidates")  # a join's output, written to expose its size
        children = (hours.select("user_id", bucket_start(F.col("_h"), parent).alias("_blk"),
                                 bucket_start(F.col("_h"), child).alias("_child"))
                    .join(probe, ["user_id", "_blk"])
                    .where((F.col("_child") < F.col("to_s")) & (F.col("_child") + child > F.col("from_s")))
                    .select(*req_cols, F.col("_child").alias("_blk")))
        # Several hours share a child block; the hour level is already distinct.
        cur = children.distinct() if child != HOUR else children
    return cur.select(*req_cols, F.col("_blk").alias("hour_s"))


def packed_rows(table: DataFrame, time_col: str, ties: tuple[Column, ...] = ()) -> DataFrame:
    """(user_id, _hk, _n, _rows): the rows of each user and hour ``_hk`` as arrays of at most PACKED_ROWS, with their length.

    A row's ``_k`` is its place in the hour, from 1, by time and then ``ties``;
    the arrays are sorted by it.
    """
    order = Window.partitionBy("user_id", "_hk").orderBy(time_col, *ties)
    row = F.struct("_k", *[c for c in table.columns if c != "user_id"])
    return (table.withColumn("_hk", bucket_start(F.col(time_col), HOUR)).withColumn("_k", F.row_number().over(order))
            .groupBy("user_id", "_hk", F.expr(f"(_k - 1) div {PACKED_ROWS}").alias("_part"))
            .agg(F.count("*").alias("_n"), F.sort_array(F.collect_list(row)).alias("_rows")).drop("_part"))


def _packed_candidates(requests: DataFrame, table: DataFrame, time_col: str, ties: tuple[Column, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The hours that each request meets, and the packed rows of all requested users; both written."""
    requests = materialize(valid_requests(requests).select("request_id", "user_id", "from_s", "to_s"), "requests")
    # The semi-join on the user passes below an aggregation (such as an hourly
    # rollup), so only requested users' rows are computed at all.
    packed = materialize(packed_rows(requested_rows(table, requests, time_col), time_col, ties), "packed-rows")
    cand = materialize(candidate_hours(requests, packed, "_hk").select(
        "user_id", F.col("hour_s").alias("_hk"), "request_id",
        F.col("from_s").alias("req_from_s"), F.col("to_s").alias("req_to_s")), "range-candidates")
    return cand, packed


def _unpacked(cand: DataFrame, packed: DataFrame, table: DataFrame, time_col: str, *more: Column) -> DataFrame:
    """The rows of ``packed`` that lie in the ranges of ``cand``, with the columns of ``table``, the request's and ``more``.

    A few hours of a heavy user may give most answers from few bytes, so the
    number of tasks does not follow the size of what they read.  The merge join
    takes the candidates one by one, so a task holds the answers of one request
    in one hour at a time, not those of all requests for that hour.
    """
    time = F.col("_r")[time_col]
    tasks = UNPACK_TASKS * cand.sparkSession.sparkContext.defaultParallelism
    cand, packed = (side.repartition(tasks, "user_id", "_hk") for side in (cand, packed))
    return (cand.join(packed.hint("merge"), ["user_id", "_hk"]).withColumn("_r", F.explode("_rows"))
            .where((time >= F.col("req_from_s")) & (time < F.col("req_to_s")))
            .select(*[F.col(c) if c == "user_id" else F.col("_r")[c].alias(c) for c in table.columns],
                    "request_id", "req_from_s", "req_to_s", *more))


def rows_in_ranges(requests: DataFrame, table: DataFrame, time_col: str = "ts_s") -> DataFrame:
    """Every (request, row) pair where the row's user equals the request's and
    ``from_s <= time < to_s``.  The table's columns are kept; request_id,
    req_from_s and req_to_s are added."""
    cand, packed = _packed_candidates(requests, table, time_col)
    return _unpacked(cand, packed, table, time_col)


def numbered_rows_in_ranges(requests: DataFrame, table: DataFrame, ties: tuple[Column, ...], time_col: str = "ts_s") -> DataFrame:
    """As :func:`rows_in_ranges`, with ``line_no``: the row's number in its request, from 1, by time and then ``ties``.

    Rows are numbered once for each user, not for each request: a row's
    number is its place among the user's rows less the rows before the range.
    """
    cand, packed = _packed_candidates(requests, table, time_col, ties)
    earlier = Window.partitionBy("user_id").orderBy("_hk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(packed.groupBy("user_id", "_hk").agg(F.sum("_n").alias("_n")).select(
        "user_id", "_hk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")), "row-offsets")
    request = ["request_id", "user_id", "req_from_s"]
    first = materialize(cand.groupBy(*request).agg(F.min("_hk").alias("_hk")), "first-hours")
    # Only a range that starts within its first hour leaves out rows of that hour.
    skipped = F.when(F.col("_hk") < F.col("req_from_s"), count_before(F.col("_rows"), lambda r: r[time_col] < F.col("req_from_s")))
    starts = (first.join(packed, ["user_id", "_hk"]).groupBy(*request, "_hk").agg(F.coalesce(F.sum(skipped), F.lit(0)).alias("_skipped"))
              .join(offsets, ["user_id", "_hk"]).select(*request, (F.col("_offset") + F.col("_skipped")).alias("_start")))
    shifted = materialize(cand.join(offsets, ["user_id", "_hk"]).join(starts, request)
                          .withColumn("_shift", F.col("_offset") - F.col("_start")).drop("_offset", "_start"), "range-candidates")
    return _unpacked(shifted, packed, table, time_col, (F.col("_shift") + F.col("_r")["_k"]).alias("line_no"))


# Each pyramid level merges this many blocks of the level below (a power of two).
PYRAMID_FAN_BITS = 4


def _pyramid_blocks_sql(levels: int, bits: int = PYRAMID_FAN_BITS) -> str:
    """SQL generator listing the pyramid blocks that tile whole hours [_lo, _hi).

    At level k blocks hold 2**(bits*k) hours.  Level k contributes the blocks
    of [L_k, R_k) not inside a level k+1 block: [L_k, L_{k+1}*F) and
    [R_{k+1}*F, R_k), or all of [L_k, R_k) once level k+1 holds none; so a
    request touches at most 2*(F-1) blocks per level.
    """
    def lo(k):
        return f"shiftright(_lo + shiftleft(1L, {bits} * ({k})) - 1, {bits} * ({k}))"

    def hi(k):
        return f"shiftright(_hi, {bits} * ({k}))"

    def run(a, b):
        return f"CASE WHEN {a} < {b} THEN sequence({a}, {b} - 1) ELSE array() END"

    fan = 1 << bits
    level = (f"transform(CASE WHEN {lo('k')} >= {hi('k')} THEN array() "
             f"WHEN {lo('(k + 1)')} >= {hi('(k + 1)')} THEN {run(lo('k'), hi('k'))} "
             f"ELSE concat({run(lo('k'), f'{lo('(k + 1)')} * {fan}')}, {run(f'{hi('(k + 1)')} * {fan}', hi('k'))}) END, "
             f"b -> named_struct('lvl', k, 'blk', b))")
    return f"explode(flatten(transform(sequence(0, {levels}), k -> {level}))) AS b"


def pyramid_levels(first_hour: int, last_hour: int) -> int:
    """How many levels above the hours a pyramid over these hour numbers needs."""
    return -(-(last_hour - first_hour + 1).bit_length() // PYRAMID_FAN_BITS)


def in_pyramid(hourly: DataFrame, hour: Column, base: int, levels: int) -> DataFrame:
    """Each row of ``hourly`` once per level, with ``lvl`` and the block ``blk`` that holds its ``hour`` (a number)."""
    return (hourly.withColumn("_h", hour - base).withColumn("lvl", F.explode(F.sequence(F.lit(0), F.lit(levels))))
            .withColumn("blk", F.expr(f"shiftright(_h, {PYRAMID_FAN_BITS} * lvl)")).drop("_h"))


def whole_hour_blocks(requests: DataFrame, base: int, last: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, user_id, ``keep``..., lvl, blk): the blocks that tile the hours starting in [from_s, to_s)."""
    number = lambda c: floor_div(F.col(c) + (HOUR - 1), HOUR) - base
    req = _clamped(requests, base * HOUR, (last + 1) * HOUR - 1).withColumn("_lo", number("_from")).withColumn("_hi", number("_to"))
    return _tiled(req, pyramid_levels(base, last), keep)


def _tiled(req: DataFrame, levels: int, keep: tuple[str, ...] = ()) -> DataFrame:
    return materialize(req.select("request_id", "user_id", *keep, F.expr(_pyramid_blocks_sql(levels)))
                       .select("request_id", "user_id", *keep, F.col("b.lvl").alias("lvl"), F.col("b.blk").alias("blk")),
                       "range-blocks")


def range_totals(requests: DataFrame, table: DataFrame, time_col: str = "ts_s",
                 value_col: str = "spend", with_bucket_start: bool = False, whole_buckets: bool = False) -> DataFrame:
    """(request_id, total): exact sum of ``value_col`` over the user's rows with
    ``from_s <= time < to_s``; only requests with at least one such row appear.

    With ``with_bucket_start`` a second column, ``bucket_total``, sums whole
    hours whose start lies in [from_s, to_s) -- what an hourly rollup answers
    -- from the same pyramid and edge join.  With ``whole_buckets`` only that
    sum is wanted: ``total`` holds it, and no row is read for partial hours.
    """
    requests = materialize(valid_requests(requests).select("request_id", "user_id", "from_s", "to_s"), "requests")
    rows = (requested_rows(table, requests, time_col).where(F.col(value_col).isNotNull())
            .select("user_id", F.col(time_col).alias("_t"), F.col(value_col).alias("_v")))
    # Hourly sums, computed once: the extent and every pyramid level read them.
    hourly = materialize(rows.groupBy("user_id", floor_div(F.col("_t"), HOUR).alias("_hour"))
                         .agg(F.sum("_v").alias("_s")), "hourly-sums")
    hour_extent = time_extent(hourly, "_hour")
    if hour_extent is None:
        empty = valid_requests(requests).select("request_id", F.lit(None).cast(TOTAL).alias("total"))
        if with_bucket_start:
            empty = empty.withColumn("bucket_total", F.lit(None).cast(TOTAL))
        return empty.limit(0)
    base, last = hour_extent
    levels = pyramid_levels(base, last)
    pyramid = (in_pyramid(hourly, F.col("_hour"), base, levels)
               .groupBy("user_id", "lvl", "blk").agg(F.sum("_s").alias("_s")))

    # Clamp to whole hours: no row lies outside them, and a bucket-start total
    # keeps its first bucket.
    req = (_clamped(requests, base * HOUR, (last + 1) * HOUR - 1)
           .withColumn("_lo", floor_div(F.col("_from") + (HOUR - 1), HOUR) - base)
           .withColumn("_hi", floor_div(F.col("_to") + (HOUR - 1 if whole_buckets else 0), HOUR) - base))
    blocks = _tiled(req, levels)
    whole_hours = pyramid.join(blocks, ["user_id", "lvl", "blk"]).select(
        "request_id", "_s", F.col("_s").alias("_bs"))

    if whole_buckets:
        return whole_hours.groupBy("request_id").agg(F.sum("_s").cast(TOTAL).alias("total"))

    # Partial hours at either end, summed from the rows of just those hours.
    left_h = floor_div(F.col("_from"), HOUR)
    right_h = floor_div(F.col("_to"), HOUR)
    left = F.struct(left_h.alias("h"), F.col("_from").alias("a"),
                    F.least(F.col("_to"), (left_h + 1) * HOUR).alias("b"),
                    (F.pmod(F.col("_from"), F.lit(HOUR)) != 0).alias("ok"), F.lit(False).alias("whole"))
    right = F.struct(right_h.alias("h"), (right_h * HOUR).alias("a"), F.col("_to").alias("b"),
                     ((F.pmod(F.col("_to"), F.lit(HOUR)) != 0) & (right_h * HOUR >= F.col("_from"))).alias("ok"),
                     F.lit(True).alias("whole"))
    edges = materialize(
        req.select("request_id", "user_id", F.explode(F.filter(F.array(left, right), lambda s: s["ok"])).alias("e"))
        .select("request_id", "user_id", F.col("e.h").alias("_hh"), F.col("e.a").alias("_a"),
                F.col("e.b").alias("_b"), F.col("e.whole").alias("_whole")), "range-edges")
    # One row a second at most, so an edge meets no more than 3,600 however large the table.
    edge_rows = rows.groupBy("user_id", "_t").agg(F.sum("_v").alias("_v")).withColumn("_hh", floor_div(F.col("_t"), HOUR))
    in_segment = (F.col("_t") >= F.col("_a")) & (F.col("_t") < F.col("_b"))
    # The right edge's hour starts inside the range, so a bucket-start total takes all of it.
    partial = (edge_rows.join(edges, ["user_id", "_hh"])
               .where(in_segment | F.col("_whole"))
               .select("request_id", F.when(in_segment, F.col("_v")).alias("_s"),
                       F.when(F.col("_whole"), F.col("_v")).alias("_bs")))

    sums = whole_hours.unionByName(partial).groupBy("request_id")
    if not with_bucket_start:
        return (whole_hours.drop("_bs").unionByName(partial.drop("_bs").where(F.col("_s").isNotNull()))
                .groupBy("request_id").agg(F.sum("_s").cast(TOTAL).alias("total")))
    return sums.agg(F.sum("_s").cast(TOTAL).alias("total"), F.sum("_bs").cast(TOTAL).alias("bucket_total"))


def totals_for_all(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per request: its total, 0.00 when nothing matched, null when
    the user or a bound is missing."""
    missing = F.col("user_id").isNull() | F.col("from_s").isNull() | F.col("to_s").isNull()
    return (requests.join(totals, "request_id", "left")
            .withColumn("total", F.when(missing, F.lit(None).cast(TOTAL))
                        .otherwise(F.coalesce(F.col("total"), F.lit(0).cast(TOTAL)))))
