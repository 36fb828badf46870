"""Exact and approximate medians against brute force; gap-free serial ids."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.operators import medians, serial
from meterline.operators.serial import with_serial_id
from meterline.plans import jobs


def brute_median(values):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    n = len(v)
    mid = v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2
    return Decimal(mid).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


values_strategy = st.lists(
    st.one_of(st.none(), st.decimals(min_value=Decimal("-99999999999999"), max_value=Decimal("99999999999999"),
                                     places=4, allow_nan=False, allow_infinity=False),
              st.sampled_from([Decimal("7500000"), Decimal("1.0001"), Decimal("0")])),
    min_size=0, max_size=60)


@settings(max_examples=15, deadline=None)
@given(values_strategy)
def test_exact_median_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(18,4)").repartition(3)
    assert medians.exact_medians(df, ["x"], buckets=16)["x"] == brute_median(values)


def test_exact_median_with_one_value_holding_a_third(spark):
    values = [Decimal(1)] * 3000 + [Decimal(i) / 7 for i in range(6000)]
    df = spark.createDataFrame([(v.quantize(Decimal("0.0001")),) for v in values], "x decimal(18,4)")
    got = medians.exact_medians(df, ["x"])["x"]
    assert got == brute_median([v.quantize(Decimal("0.0001")) for v in values])


def test_approx_medians_within_rank_bound(spark, sf01):
    repaired = jobs.repaired_records(spark, sf01)
    approx = {r.measure: r for r in jobs.approx_usage_medians(spark, sf01).collect()}
    for c in ("pemakaian_listrik", "pemakaian_air", "service_charge_base"):
        vals = sorted(r[0] for r in repaired.select(c).where(F.col(c).isNotNull()).collect())
        n = len(vals)
        assert approx[c].n == n
        m = approx[c].median
        first = sum(1 for v in vals if v < m) + 1
        last = sum(1 for v in vals if v <= m)
        bound = 0.01 * n + 1
        assert first <= last, "the median must be a value of the column"
        assert max(first, n / 2 - bound) <= min(last, n / 2 + bound)


def test_serial_ids_are_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 10007).alias("k"), F.col("id").alias("v"))
    out = with_serial_id(df.repartition(7), ["k"], "sid", partitions=5).collect()
    ordered = sorted(out, key=lambda r: r.k)
    assert [r.sid for r in ordered] == list(range(1, 5001))


def test_serial_ids_with_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert with_serial_id(df, ["k"], "sid").count() == 0


def test_passing_rows_are_numbered_as_they_lie(spark):
    rows = spark.range(500).select((F.col("id") * 7 % 500).alias("at"), (F.col("id") % 3 == 0).alias("bad"))
    stored = serial.materialize(serial.in_order(rows, ["at"], 6, last=F.col("bad")))
    found = serial.numbered(stored.where("NOT bad"), "n").orderBy("at").collect()
    assert [r.n for r in found] == list(range(1, 334))


def test_columns_made_after_the_shuffle_are_not_carried_by_it(spark):
    rows = spark.range(500).select((F.col("id") * 7 % 500).alias("at"))
    placed = serial.in_order(rows, ["at"], 6, last=F.col("odd"), made=lambda r: r.withColumn("odd", F.col("at") % 2 == 1))
    shuffled = placed._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "odd" in shuffled[0] and "odd" not in shuffled[1]
    found = serial.numbered(serial.materialize(placed).where("NOT odd"), "n").orderBy("at").collect()
    assert [(r["at"], r.n) for r in found] == [(2 * i, i + 1) for i in range(250)]


def test_running_counts_of_a_group_cut_into_ranges(spark):
    rows = [("a", v, v % 3 + 1) for v in range(400)] + [("b", v, 2) for v in range(5)]
    df = spark.createDataFrame(rows, "g string, v int, n long").repartition(4)
    found = serial.running_counts(df, ["g"], "v", partitions=8).collect()
    assert sorted((r.g, r.v, r.lower, r["all"]) for r in found) == sorted(
        (g, v, sum(m for h, w, m in rows if h == g and w < v), sum(m for h, _, m in rows if h == g)) for g, v, _ in rows)
