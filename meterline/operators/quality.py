"""Data-quality checks: table rules, orphan keys, export audits and metrics.

Every check is an aggregate over whole tables, computed on the cluster; only
the (small) violation or metric tables come back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.star import broadcast_if_small

# Declared rules of the four warehouse tables.
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_waktu": ("id_waktu", "tanggal_tagihan"),
    "dim_tenant": ("id_tenant",),
    "dim_unit_properti": ("id_properti",),
    "fact_tagihan_utilitas": ("id_fakta_tagihan",),
}
NULLABLE_COLUMNS: frozenset[str] = frozenset(
    {"hari", "luas_tanah", "luas_bangunan", "kapasitas_listrik", "etl_loaded_at"})
MAX_LENGTHS: dict[str, int] = {
    "bulan": 20, "kuartal": 5, "tahun_kuartal": 10, "hari": 20, "nama_perusahaan": 255,
    "sektor_industri": 100, "asal_negara": 100, "kode_blok": 50, "tipe_unit": 100,
}
NON_NEGATIVE: frozenset[str] = frozenset({"pemakaian_listrik", "pemakaian_air"})

# Foreign keys of the fact table: (key column, dimension table).
FACT_FOREIGN_KEYS: tuple[tuple[str, str], ...] = (
    ("id_waktu", "dim_waktu"), ("id_tenant", "dim_tenant"), ("id_properti", "dim_unit_properti"))


def _row_rules(columns: Sequence[str]) -> list[tuple[str, Column]]:
    """(rule name, 'row breaks it' predicate) for the per-row rules of a table."""
    rules: list[tuple[str, Column]] = []
    for c in columns:
        if c not in NULLABLE_COLUMNS:
            rules.append((f"not_null:{c}", F.col(c).isNull()))
        if c in MAX_LENGTHS:
            rules.append((f"max_length:{c}", F.coalesce(F.length(c) > MAX_LENGTHS[c], F.lit(False))))
        if c in NON_NEGATIVE:
            rules.append((f"non_negative:{c}", F.coalesce(F.col(c) < 0, F.lit(False))))
    return rules


def row_rule_flags(df: DataFrame) -> list[tuple[str, Column]]:
    """Per-row rules for the columns of ``df``, for flagging rows (see the quarantine load)."""
    return _row_rules(df.columns)


def _violations(table: str, df: DataFrame) -> DataFrame:
    """Bad rows of every rule of one table, from one scan.

    Every row gives its keys and the rules that it breaks; equal ones are
    counted before they are shuffled.
    """
    def found(rule: str, key: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(rule).alias("rule"), key.cast("string").alias("key")))

    keys = [c for c in UNIQUE_COLUMNS.get(table, ()) if c in df.columns]
    rows = [found(f"unique:{c}", F.col(c), F.col(c).isNotNull()) for c in keys]
    rows += [found(rule, F.lit(None), broken) for rule, broken in _row_rules(df.columns)]
    counts = (df.select(F.inline(F.array_compact(F.array(*rows)))).groupBy("rule", "key")
                .agg(F.count(F.lit(1)).alias("n")))
    bad = counts.where(~F.startswith("rule", F.lit("unique:")) | (F.col("n") > 1))
    return bad.groupBy("rule").agg(F.sum("n").alias("bad_rows")).select(
        F.lit(table).alias("table_name"), "rule", "bad_rows")


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared rule, for every rule broken at least once.

    Rules: unique keys (rows whose non-NULL key occurs more than once), NOT
    NULL columns, text lengths in characters and non-negative usage.  An
    empty result means the tables may be written.
    """
    return reduce(DataFrame.unionByName, [_violations(table, df) for table, df in tables.items()])


def find_orphans(fact: DataFrame, dims: Mapping[str, DataFrame],
                 keys: Sequence[tuple[str, str]] = FACT_FOREIGN_KEYS) -> DataFrame:
    """Fact rows whose non-NULL key has no row in its dimension; one row per key.

    Fact rows are counted per key value before the join, so a value that many
    rows share reaches it as one row.
    """
    parts = []
    for key, dim_name in keys:
        used = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = used.join(dims[dim_name].select(key), key, "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bad_rows")).select(
            F.lit(key).alias("key_column"), F.lit(dim_name).alias("dimension"), "bad_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(spark: SparkSession, expected: Mapping[str, int],
                     stored: Mapping[str, int]) -> DataFrame:
    """Expected against stored row counts per table; a mismatch is reported."""
    rows = [(t, int(expected[t]), int(stored[t]) if stored.get(t) is not None else None)
            for t in expected]
    df = spark.createDataFrame(rows, "table_name string, expected_rows bigint, stored_rows bigint")
    return df.withColumn("ok", F.coalesce(F.col("expected_rows") == F.col("stored_rows"), F.lit(False)))


_BILL_CONTENT = ("tanggal", "tenant_id", "properti_id",
                 "pemakaian_listrik", "pemakaian_air", "service_charge_base")


def trx_id_collisions(records: DataFrame, order: Sequence[str] = ("export_id", "line_no")) -> DataFrame:
    """Bill ids carried by more than one different bill row.

    Reports all rows of the id (exact repeats included), the number of
    different contents (NULL equal to NULL) and the row deduplication keeps.
    Contents of an id are told apart by their 64-bit hashes, so that tasks sort
    and send four numbers a row.
    """
    # The hash skips NULLs, so it also takes which columns are NULL.
    content = F.xxhash64(*_BILL_CONTENT, *[F.col(c).isNull() for c in _BILL_CONTENT])
    per_content = records.groupBy("trx_id", content.alias("content")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct(*[F.col(c) for c in order])).alias("last"))
    per_id = per_content.groupBy("trx_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.max("last").alias("last"))
    return per_id.where(F.col("distinct_rows") > 1).select(
        "trx_id", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        F.col(f"last.{order[0]}").alias("kept_export_id"),
        F.col(f"last.{order[1]}").alias("kept_line_no"))


def export_periods(log: DataFrame) -> DataFrame:
    """One row per export id: its kind and period (repeat deliveries share them)."""
    return log.groupBy("export_id").agg(F.max("report_kind").alias("report_kind"),
                                        F.max("period").alias("period"))


def late_bills(clean: DataFrame, log: DataFrame) -> DataFrame:
    """Clean bills reported in a file for a later month than their own date."""
    periods = broadcast_if_small(export_periods(log).select("export_id", "period"))
    joined = clean.where(F.col("tanggal").isNotNull()).join(periods, "export_id")
    p_year = F.substring("period", 1, 4).cast("int")
    p_month = F.substring("period", 6, 2).cast("int")
    late = (p_year * 12 + p_month) - (F.year("tanggal") * 12 + F.month("tanggal"))
    return (joined.withColumn("months_late", late.cast("int"))
                  .where(F.col("months_late") >= 1)
                  .select("trx_id", "tanggal", "export_id", "period", "months_late"))


def resent_exports(log: DataFrame, row_tables: Sequence[DataFrame]) -> DataFrame:
    """Export files delivered more than once, and the surplus rows the repeats added."""
    deliveries = (log.groupBy("export_id").agg(
        F.max("report_kind").alias("report_kind"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
        .where(F.col("deliveries") > 1))
    keys = broadcast_if_small(deliveries.select("export_id"))
    rows = None
    for t in row_tables:
        part = t.select("export_id", "line_no").join(keys, "export_id", "left_semi")
        rows = part if rows is None else rows.unionByName(part)
    per_line = rows.groupBy("export_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    surplus = per_line.groupBy("export_id").agg((F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"))
    return deliveries.join(surplus, "export_id", "left").select(
        "export_id", "report_kind", F.col("deliveries").cast("bigint"),
        "first_received_at", "last_received_at",
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"))


# A footer line stating a count: a label, a colon, then digits only.
_COUNT_FOOTER = r"^[^:]+:\s*([0-9]+)\s*$"


def _footer_and_data(rows: DataFrame, text: Column, is_data: Column) -> DataFrame:
    """Per export: stated count (from the last count footer after the data) and data rows."""
    per_line = rows.select("export_id", "line_no", text.alias("text"), is_data.alias("is_data"))
    # A file delivered twice repeats its lines exactly; keep one copy per line.
    lines = per_line.groupBy("export_id", "line_no").agg(
        F.max("text").alias("text"), F.max("is_data").alias("is_data"))
    stated = F.when(F.col("text").rlike(_COUNT_FOOTER),
                    F.regexp_extract("text", _COUNT_FOOTER, 1).try_cast("bigint"))
    agg = lines.groupBy("export_id").agg(
        F.count_if("is_data").alias("data_rows"),
        F.max(F.when(F.col("is_data"), F.col("line_no"))).alias("last_data"),
        F.max_by(F.struct(F.col("line_no").alias("at"), stated.alias("n")),
                 F.when(stated.isNotNull(), F.col("line_no"))).alias("footer"))
    return agg.select(
        "export_id",
        F.when(F.col("footer.n").isNotNull()
               & (F.col("footer.at") > F.coalesce(F.col("last_data"), F.lit(0))),
               F.col("footer.n")).alias("stated_rows"),
        F.col("data_rows").cast("bigint"))


def export_footer_reconcile(parsed_tenant_lines: DataFrame, bill_rows: DataFrame,
                            log: DataFrame, tenant_exports: DataFrame) -> DataFrame:
    """Footer count against data rows received, per export file.

    Tenant files (``parse_tenant_lines`` output): data rows are the parsed
    tenant records.  Bill files: distinct lines whose tenant id cell is
    filled, junk keys included.  ``tenant_exports`` has the ``export_id`` of
    every tenant file received: one cut off before its first record has no
    parsed line, and is listed with no data rows.
    """
    t = (tenant_exports.select(F.col("export_id").cast("bigint").alias("export_id")).distinct()
         .join(_footer_and_data(parsed_tenant_lines, F.col("line"), F.col("is_record")), "export_id", "left")
         .fillna(0, ["data_rows"]))
    b = _footer_and_data(bill_rows, F.col("trx_id"), F.col("tenant_id").isNotNull())
    both = t.unionByName(b)
    kinds = broadcast_if_small(export_periods(log).select("export_id", "report_kind"))
    return both.join(kinds, "export_id", "left").select(
        "export_id", "report_kind", F.col("stated_rows").cast("bigint"), "data_rows",
        F.coalesce(F.col("stated_rows") == F.col("data_rows"), F.lit(False)).alias("ok"))


def metric_table(*aggregates: DataFrame) -> DataFrame:
    """The columns of one-row aggregates as (metric, value); columns of the same name are added up."""
    out = None
    for df in aggregates:
        part = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("decimal(28,4)").alias("value")) for c in df.columns])))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("metric").agg(F.sum("value").cast("decimal(38,4)").alias("value"))


# A reading this many times above (or below) its unit's typical month is flagged.
ANOMALY_FACTOR = 3
ANOMALY_MEASURES: tuple[str, ...] = ("pemakaian_listrik", "pemakaian_air")


def usage_anomalies(bills: DataFrame, factor: float = ANOMALY_FACTOR,
                    measures: Sequence[str] = ANOMALY_MEASURES, accuracy: int = 10_000) -> DataFrame:
    """Bills whose reading is far from the same unit's typical month.

    ``bills`` are deduplicated, parsed bills before imputation and capping
    (so outliers are still visible).  A unit's typical reading is its median
    from a mergeable quantile sketch (rank error ``1 / accuracy``), computed
    with partial aggregation, so a unit holding many bills costs no more
    than others.  One row per flagged (bill, measure): readings above
    ``factor`` times the typical value or below it divided by ``factor``.
    """
    from meterline.operators.star import join_dimension

    typical = bills.where(F.col("properti_id").isNotNull()).groupBy("properti_id").agg(
        *[F.percentile_approx(m, 0.5, accuracy).alias(f"_typ_{m}") for m in measures])
    joined = join_dimension(bills.where(F.col("properti_id").isNotNull()), typical, "properti_id")
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"_typ_{m}").alias("typical"))
        for m in measures])
    stacked = joined.select("trx_id", "properti_id", "tanggal", F.explode(rows).alias("r")).select(
        "trx_id", "properti_id", "tanggal", "r.measure", "r.value", "r.typical")
    ratio = (F.col("value") / F.col("typical")).cast("double")
    flagged = stacked.where((F.col("typical") > 0) & F.col("value").isNotNull()
                            & ((ratio > factor) | (ratio < 1.0 / factor)))
    return flagged.select(
        "trx_id", "properti_id", "tanggal", "measure",
        F.col("value").cast("decimal(18,4)").alias("value"),
        F.col("typical").cast("decimal(18,4)").alias("typical"),
        ratio.alias("ratio"))
