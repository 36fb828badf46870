"""Warehouse runs: validated full reload, quarantine load, dashboard refresh and views.

The four warehouse tables are ``dim_waktu``, ``dim_tenant``,
``dim_unit_properti`` and ``fact_tagihan_utilitas``; ``mvw_dashboard`` is the
stored star join.  They are catalog tables with declared types (see
``plans.catalog``); a run that fails or stops half way leaves the previous ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import cleaning, quality, star
from meterline.operators.serial import in_order, numbered
from meterline.plans.catalog import Staged, Tables
from meterline.plans.jobs import StarBuild
from meterline.plans.summary_views import SUMMARY_VIEWS
from meterline.sources.storage import default_warehouse_root, warehouse_root_for

WAREHOUSE_TABLES: tuple[str, ...] = ("dim_waktu", "dim_tenant", "dim_unit_properti",
                                     "fact_tagihan_utilitas")
FACT = "fact_tagihan_utilitas"
DASHBOARD = "mvw_dashboard"
QUARANTINE = "quarantine"

LOAD_RESULT_SCHEMA = "table_name string, rule string, bad_rows bigint, stored_rows bigint"
QUARANTINE_RESULT_SCHEMA = "table_name string, stored_rows bigint, quarantined bigint"

# Source key of a quarantined row, per table.
SOURCE_KEYS: dict[str, str] = {
    "dim_waktu": "id_waktu", "dim_tenant": "id_tenant",
    "dim_unit_properti": "id_properti", FACT: "trx_id",
}


# Declared layout of the warehouse tables; every column is nullable in Parquet,
# the not-null and length rules are enforced by ``quality.check_constraints``.
WAREHOUSE_SCHEMAS: dict[str, str] = {
    "dim_waktu": ("id_waktu bigint, tanggal_tagihan date, bulan string, bulan_angka int, kuartal string, "
                  "tahun_kuartal string, hari string, tahun int"),
    "dim_tenant": "id_tenant bigint, nama_perusahaan string, sektor_industri string, asal_negara string",
    "dim_unit_properti": ("id_properti bigint, kode_blok string, tipe_unit string, luas_tanah decimal(10,2), "
                          "luas_bangunan decimal(10,2), kapasitas_listrik int"),
    "fact_tagihan_utilitas": ("id_fakta_tagihan bigint, id_waktu bigint, id_tenant bigint, id_properti bigint, "
                              "pemakaian_listrik decimal(12,2), tagihan_listrik decimal(15,2), "
                              "pemakaian_air decimal(12,2), tagihan_air decimal(15,2), "
                              "service_charge decimal(15,2), pajak_pju decimal(15,2), "
                              "biaya_akhir decimal(15,2), etl_loaded_at timestamp_ntz"),
}


def _declared(table: str, rows: DataFrame) -> DataFrame:
    """The declared columns of a warehouse table, with their types."""
    return rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in
                         (c.split(" ", 1) for c in WAREHOUSE_SCHEMAS[table].split(", "))])


def reset_warehouse(tables: Tables) -> None:
    """Drop the warehouse tables, dashboard and summary views, whichever exist, and create the tables empty.

    Until the next load the warehouse counts as not loaded.
    """
    for view in SUMMARY_VIEWS:
        tables.spark.sql(f"DROP VIEW IF EXISTS {view}")
    tables.drop([DASHBOARD, *WAREHOUSE_TABLES])
    tables.create(WAREHOUSE_SCHEMAS)


def tables_for(spark: SparkSession, root: str | None = None) -> Tables:
    return Tables(spark, root or default_warehouse_root(spark))


def _stage_warehouse(tables: Tables, loaded: Mapping[str, DataFrame]) -> dict[str, Staged]:
    """Write the four tables and the dashboard of just these rows."""
    staged = {t: tables.stage(t, _declared(t, loaded[t])) for t in WAREHOUSE_TABLES}
    return staged | {DASHBOARD: _stage_dashboard(tables, {t: new.rows for t, new in staged.items()})}


def _stage_dashboard(tables: Tables, loaded: Mapping[str, DataFrame]) -> Staged:
    """Write the dashboard rows, by date within every file, so that filters on a period skip most of its pages.

    The rows are wide, so they are not shuffled once more to part the files by date.
    """
    rows = star.dashboard(*(loaded[t] for t in (FACT, "dim_waktu", "dim_tenant", "dim_unit_properti")))
    return tables.stage(DASHBOARD, rows.sortWithinPartitions("tanggal_tagihan"))


def validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rule violations of the built tables, orphan keys named ``orphan:<key>``."""
    rules = quality.check_constraints(tables)
    orphans = quality.find_orphans(tables[FACT], tables).where(F.col("bad_rows") > 0).select(
        F.lit(FACT).alias("table_name"),
        F.concat(F.lit("orphan:"), F.col("key_column")).alias("rule"),
        "bad_rows")
    return rules.unionByName(orphans)


def refresh_dashboard(tables: Tables) -> DataFrame:
    """Rebuild ``mvw_dashboard`` in full from the current warehouse tables and return it.  Errors propagate."""
    tables.publish({DASHBOARD: _stage_dashboard(tables, {t: tables.read(t) for t in WAREHOUSE_TABLES})})
    return tables.read(DASHBOARD)


def full_reload(spark: SparkSession, data_dir: str, root: str | None = None,
                loaded_at: datetime | None = None) -> DataFrame:
    """Validate, then replace the four warehouse tables and rebuild the dashboard.

    If any rule has bad rows nothing is written and the result lists them
    (``stored_rows`` NULL).  Otherwise dimensions are written before the
    fact, the dashboard is rebuilt, and the result has one row per table:
    ``loaded``, or ``count_mismatch`` with the difference when the rows read
    back are not as many as were prepared.
    """
    stored = tables_for(spark, root)
    # The built tables read stored stages (clean bills, dimensions, numbered
    # fact), so validating and then writing them does not rebuild them.
    tables = StarBuild(spark, data_dir, loaded_at, numbered=True).tables()
    bad = validation_report(tables).collect()
    if bad:
        return spark.createDataFrame(
            [(r["table_name"], r["rule"], r["bad_rows"], None) for r in bad], LOAD_RESULT_SCHEMA)
    prepared = {t: tables[t].count() for t in WAREHOUSE_TABLES}
    stored.publish(_stage_warehouse(stored, tables))
    found = {t: stored.count(t) for t in WAREHOUSE_TABLES}
    return spark.createDataFrame(
        [(t, "loaded" if found[t] == prepared[t] else "count_mismatch", abs(found[t] - prepared[t]), found[t])
         for t in WAREHOUSE_TABLES], LOAD_RESULT_SCHEMA)


def reconcile_after_load(spark: SparkSession, data_dir: str, root: str | None = None,
                         loaded_at: datetime | None = None) -> DataFrame:
    """Write the built tables, read each back and compare row counts."""
    stored, built = tables_for(spark, root), StarBuild(spark, data_dir, loaded_at, numbered=True).tables()
    expected = {t: built[t].count() for t in WAREHOUSE_TABLES}
    stored.replace({t: _declared(t, built[t]) for t in WAREHOUSE_TABLES})
    return quality.reconcile_counts(spark, expected, {t: stored.count(t) for t in WAREHOUSE_TABLES})


# ---------------------------------------------------------------- quarantine


def _flag(df: DataFrame, unique: tuple[str, ...]) -> DataFrame:
    """Add ``_reasons``: every row rule the row breaks, plus shared duplicated keys."""
    reasons = [F.when(pred, F.lit(name)) for name, pred in quality.row_rule_flags(df)]
    out = df
    for col in unique:
        dup = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1).select(col, F.lit(True).alias(f"_dup_{col}")))
        out = out.join(dup, col, "left")
        reasons.append(F.when(F.col(f"_dup_{col}"), F.lit(f"unique:{col}")))
    out = out.withColumn("_reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull()))
    return out.drop(*[f"_dup_{c}" for c in unique])


def _flag_bills(bills: DataFrame) -> DataFrame:
    """Add ``_reasons`` to keyed bills: the fact rules they break once priced, and keys flagged as ``_no_<key>``."""
    fact = star.priced_fact(bills.withColumn("_bill", F.struct("*")), (*cleaning.FILE_ORDER, "_bill"))
    reasons = [F.when(broken, F.lit(name)) for name, broken in quality.row_rule_flags(fact.drop("_bill"))]
    absent = [f"_no_{key}" for key, _ in quality.FACT_FOREIGN_KEYS]
    reasons += [F.when(F.col(f"_bill.{c}"), F.lit(c.replace("_no_", "orphan:", 1))) for c in absent]
    return fact.select("_bill.*", F.array_compact(F.array(*reasons)).alias("_reasons")).drop(*absent)


def _quarantine_rows(table: str, flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("_reasons") > 0).select(
        F.lit(table).alias("table_name"),
        F.col(SOURCE_KEYS[table]).cast("string").alias("source_key"),
        F.col("_reasons").alias("reasons"))


def quarantine_load(spark: SparkSession, data_dir: str | None, root: str | None = None,
                    loaded_at: datetime | None = None, build: StarBuild | None = None) -> DataFrame:
    """Load every row that passes all rules and set the others aside with reasons.

    A dimension row breaking a rule is quarantined with every row sharing its
    duplicated key; a fact row is quarantined when it breaks a fact rule or a
    key has no loaded dimension row.  Loaded fact rows are renumbered 1..n in
    file order.  The quarantine table keeps table name, source key and rules.  Fails, and
    leaves the tables as they were, when a written table has not as many rows as passed.
    """
    tables = tables_for(spark, root)
    build = build or StarBuild(spark, data_dir, loaded_at)
    dims = {"dim_waktu": build.date_dim, "dim_tenant": build.tenant_dim,
            "dim_unit_properti": build.unit_dim}
    flagged = {t: cleaning.materialize(_flag(df, quality.UNIQUE_COLUMNS[t]))
               for t, df in dims.items()}
    loaded_dims = {t: f.where(F.size("_reasons") == 0).drop("_reasons") for t, f in flagged.items()}

    # Bills are shuffled and stored before they are priced, as that more than doubles their size.
    bills = keyed = star.keyed_bills(build.clean, build.date_dim)
    # Only keys without a dimension row are joined to the bills, so that few of them or none need no shuffle.
    for key, dim_name in quality.FACT_FOREIGN_KEYS:
        used = keyed.where(F.col(key).isNotNull()).select(key).distinct()
        missing = cleaning.materialize(used.join(loaded_dims[dim_name], key, "left_anti"))
        bills = star.join_dimension(bills, missing.withColumn(f"_no_{key}", F.lit(True)), key, "left")
    # Stored once, in file order with the bad rows last, so that the passing rows can be numbered as they lie.
    fact_flagged = cleaning.materialize(
        in_order(bills, cleaning.FILE_ORDER, last=F.size("_reasons") > 0, made=_flag_bills))
    passing = numbered(fact_flagged.where(F.size("_reasons") == 0), "id_fakta_tagihan")
    loaded_fact = star.with_load_time(star.priced_fact(passing, ("id_fakta_tagihan",)), build.loaded_at)

    quarantine = None
    for t, f in {**flagged, FACT: fact_flagged}.items():
        q = _quarantine_rows(t, f)
        quarantine = q if quarantine is None else quarantine.unionByName(q)

    staged = _stage_warehouse(tables, {**loaded_dims, FACT: loaded_fact})
    staged[QUARANTINE] = tables.stage(QUARANTINE, quarantine)
    stored = {t: staged[t].rows.count() for t in (*WAREHOUSE_TABLES, QUARANTINE)}
    passed = {t: f.where(F.size("_reasons") == 0).count() for t, f in {**flagged, FACT: fact_flagged}.items()}
    if wrong := {t: (stored[t], n) for t, n in passed.items() if n != stored[t]}:
        raise RuntimeError(f"stored and prepared row counts differ: {wrong}")
    set_aside = {r["table_name"]: r["count"] for r in staged[QUARANTINE].rows.groupBy("table_name").count().collect()}
    tables.publish(staged)
    return spark.createDataFrame([(t, n, set_aside.get(t, 0)) for t, n in stored.items()], QUARANTINE_RESULT_SCHEMA)


# ---------------------------------------------------------------- views


def register_summary_views(tables: Tables) -> DataFrame:
    """Create or replace the four summary views in the session's current database.

    They are SQL over the warehouse tables, so they follow every later load and
    are seen by all sessions that share the catalog.  Returns each view's row count.
    """
    spark = tables.spark
    for name, statement in SUMMARY_VIEWS.items():
        query = statement.format(db=tables.database)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")
        spark.sql(f"ALTER VIEW {name} AS {query}")
    counts = [(name, spark.table(name).count()) for name in SUMMARY_VIEWS]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def stored_columns(tables: Tables) -> DataFrame:
    """One row per column of the stored warehouse tables: place, type, whether required, and the table's rows."""
    rows = []
    for table in WAREHOUSE_TABLES:
        stored = tables.read(table)
        n = stored.count()
        rows += [(table, i, name, kind, name not in quality.NULLABLE_COLUMNS, n)
                 for i, (name, kind) in enumerate(stored.dtypes, 1)]
    return tables.spark.createDataFrame(rows, "table_name string, position int, column_name string, "
                                              "data_type string, required boolean, stored_rows bigint")


# ---------------------------------------------------------------- jobs over a data folder


def current_warehouse(spark: SparkSession, data_dir: str) -> Tables:
    """The stored warehouse of ``data_dir``; loaded first, with bad rows set aside, if there is none."""
    root = warehouse_root_for(spark, data_dir)
    tables = tables_for(spark, root)
    if not tables.loaded(WAREHOUSE_TABLES):
        quarantine_load(spark, data_dir, root)
    return tables


def warehouse_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole validated batch run over a data folder (see ``full_reload``)."""
    return full_reload(spark, data_dir, warehouse_root_for(spark, data_dir))


def warehouse_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole run that loads passing rows and quarantines the rest (see ``quarantine_load``)."""
    return quarantine_load(spark, data_dir, warehouse_root_for(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the built tables to a folder of their own, read them back and compare row counts."""
    return reconcile_after_load(spark, data_dir, f"{warehouse_root_for(spark, data_dir)}/reconciled")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored dashboard table from the current warehouse tables."""
    return refresh_dashboard(current_warehouse(spark, data_dir))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Re)register the four summary views over the current warehouse tables."""
    return register_summary_views(current_warehouse(spark, data_dir))


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the warehouse of a data folder up anew: empty typed tables, a load, the dashboard and the views."""
    tables = tables_for(spark, warehouse_root_for(spark, data_dir))
    reset_warehouse(tables)
    quarantine_load(spark, data_dir, tables.root)
    register_summary_views(tables)
    return stored_columns(tables)
