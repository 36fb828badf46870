"""Whole-column medians of decimal measures, exact or approximate.

``F.median`` gathers every value of a column into one task.  The exact median
here never does.  A 4-place decimal is an integer number of ten-thousandths,
so the value at a given rank can be found by counting: one pass takes the
count, the range and approximate quantiles just below and above the middle;
each further pass counts, per wanted rank, the values below a candidate
window and the values per bucket inside it (a grouped count with map-side
combining, so a value shared by a third of the rows costs nothing extra).
Only non-empty buckets produce rows, and a running count over them (at most
``buckets`` rows per wanted rank) locates the rank.  When a bucket is one
unit wide the value is exact; when the rank lies outside the window the
search widens to the whole range.  Usually one counting pass suffices.  Only
the few located buckets reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SCALE = 4
_UNIT = 10**SCALE
DEFAULT_BUCKETS = 1 << 22
# Half-width, in rank fraction, of the first window around the middle; well
# above the error of the quantile sketch (1 / SKETCH_ACCURACY).  A small sketch
# and a wide window keep what tasks send on small; counting makes it exact.
WINDOW = 0.005
SKETCH_ACCURACY = 1_000


def _fixed_type(df: DataFrame, c: str) -> DecimalType:
    """The type of a column of decimals with ``SCALE`` places, or the one to cast it to."""
    kind = df.schema[c].dataType
    return kind if isinstance(kind, DecimalType) and kind.scale == SCALE else DecimalType(38, SCALE)


def _decimal(units: int, kind: DecimalType) -> Column:
    return F.lit(Decimal(units).scaleb(-SCALE)).cast(kind)


def _units(value: Decimal) -> int:
    return int(Decimal(value).scaleb(SCALE))


def _locate(df: DataFrame, cols: Sequence[str], targets: list[dict], buckets: int) -> None:
    """Resolve ``target['value']`` (in ten-thousandths) for every target in place."""
    kinds = [_fixed_type(df, c) for c in cols]
    values = [F.col(c).cast(kind) for c, kind in zip(cols, kinds, strict=True)]
    open_targets = [t for t in targets if t["value"] is None]
    while open_targets:
        for t in open_targets:
            t["width"] = max(1, -(-(t["hi"] - t["lo"] + 1) // buckets))
        ends = [(values[t["m"]], _decimal(t["lo"], kinds[t["m"]]), _decimal(t["hi"], kinds[t["m"]]))
                for t in open_targets]
        inside = [value.between(lo, hi) for value, lo, hi in ends]
        below = df.agg(*[F.count_if(value < lo).alias(f"b{i}") for i, (value, lo, _) in enumerate(ends)]).first()
        # Few rows have a value in a window, so only they are taken apart.
        hits = F.array(*[
            F.when(hit, F.struct(F.lit(i).alias("t"), (
                (values[t["m"]].cast(f"decimal(38,{SCALE})") * F.lit(_UNIT)).cast("bigint") - F.lit(t["lo"])
            ).alias("u"), F.lit(t["width"]).cast("bigint").alias("w")))
            for i, (hit, t) in enumerate(zip(inside, open_targets, strict=True))])
        hist = (df.where(reduce(Column.__or__, inside)).select(F.inline(F.array_compact(hits)))
                  .groupBy("t", F.expr("u div w").alias("b")).agg(F.count(F.lit(1)).alias("c")))
        want = F.element_at(F.create_map(*[x for i, t in enumerate(open_targets)
                                           for x in (F.lit(i), F.lit(t["rank"] - below[i]))]), F.col("t"))
        found = (hist.withColumn("cum", F.sum("c").over(Window.partitionBy("t").orderBy("b")))
                     .withColumn("want", want)
                     .where((F.col("cum") - F.col("c") < F.col("want")) & (F.col("want") <= F.col("cum")))
                     .select("t", "b")
                     .collect())
        hit = {r["t"]: r["b"] for r in found}
        for i, t in enumerate(open_targets):
            if t["rank"] <= below[i]:  # search below the window
                t["lo"], t["hi"] = t["min"], t["lo"] - 1
            elif i not in hit:         # search above it
                t["lo"], t["hi"] = t["hi"] + 1, t["max"]
            else:
                lo = t["lo"] + hit[i] * t["width"]
                t["lo"], t["hi"] = lo, min(t["hi"], lo + t["width"] - 1)
                if t["lo"] == t["hi"]:
                    t["value"] = t["lo"]
        open_targets = [t for t in open_targets if t["value"] is None]


def exact_medians(df: DataFrame, cols: Sequence[str],
                  buckets: int = DEFAULT_BUCKETS) -> dict[str, Decimal | None]:
    """Exact median of each column over its non-null values.

    The middle value, or for an even count the mean of the two middle values,
    rounded half up to 4 places.  A column without values gives ``None``.
    The input is read twice per pass; pass a materialized DataFrame.
    """
    values = [F.col(c).cast(_fixed_type(df, c)) for c in cols]
    quantiles = F.array(F.lit(0.5 - WINDOW), F.lit(0.5 + WINDOW))
    stats = df.agg(*[F.struct(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
                              F.percentile_approx(v, quantiles, SKETCH_ACCURACY).alias("q")).alias(f"s{i}")
                     for i, v in enumerate(values)]).first()
    targets: list[dict] = []
    for i, (n, least, most, window) in enumerate(stats):
        if not n:
            continue
        lo, hi = _units(least), _units(most)
        # Quantiles pass through floating point, so they may lie just outside the range.
        q = [min(max(_units(x), lo), hi) for x in window]
        for k in sorted({(n + 1) // 2, n // 2 + 1}):
            targets.append({"m": i, "rank": k, "min": lo, "max": hi, "lo": q[0], "hi": q[1],
                            "value": lo if lo == hi else None})
    if any(t["value"] is None for t in targets):
        _locate(df, cols, targets, buckets)

    out: dict[str, Decimal | None] = {}
    for i, c in enumerate(cols):
        vals = [Decimal(t["value"]) / _UNIT for t in targets if t["m"] == i]
        if not vals:
            out[c] = None
            continue
        mid = sum(vals) / len(vals)
        out[c] = mid.quantize(Decimal(1).scaleb(-SCALE), rounding=ROUND_HALF_UP)
    return out


def group_middles(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """The two middle values of ``col`` for each group that has values, as ``low`` and ``high``.

    Equal values are counted before the shuffle, and ranks come from running
    sums of the counts, so no group is held in memory.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumns({"_upto": F.sum("_n").over(group.orderBy(col)), "_all": F.sum("_n").over(group)})
    return ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col(col))).alias("low"),
        F.min(F.when(F.col("_upto") * 2 > F.col("_all"), F.col(col))).alias("high"))


def group_medians(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Exact median of ``col`` for each ``key`` that has values, as column ``name``."""
    middle = F.round((F.col("low") + F.col("high")) / 2, SCALE).cast(f"decimal(18,{SCALE})")
    return group_middles(df.where(F.col(key).isNotNull()), [key], col).select(key, middle.alias(name))


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate medians from mergeable quantile sketches.

    Returns ``(measure, n, median)``; the median is a value of the column
    whose rank is within ``n / accuracy`` of the middle.  One pass, constant
    memory per task.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"n_{c}"),
                 F.percentile_approx(F.col(c), 0.5, accuracy).alias(f"q_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"n_{c}").alias("n"),
                 F.when(F.col(f"n_{c}") > 0, F.col(f"q_{c}")).alias("q"))
        for c in cols
    ])
    return wide.select(F.explode(rows).alias("r")).select(
        F.col("r.measure").alias("measure"),
        F.col("r.n").cast("bigint").alias("n"),
        F.col("r.q").cast("decimal(18,4)").alias("median"))
