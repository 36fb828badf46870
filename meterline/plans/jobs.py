"""Ready-to-run jobs over a data folder.

Every function here takes a Spark session and the folder holding the raw
input tables (see ``meterline.sources.tables``) and returns a DataFrame.  Each
is one stage of the warehouse load, or a report or check built on it, wired
from the operators with the estate's default rules.  Jobs that write
(warehouse loads, dashboard refresh) live in ``meterline.plans.warehouse``.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import billing, cleaning, marts, medians, star, tenants, units
from meterline.operators.serial import PLACE, numbered
from meterline.sources import reports, tables
from meterline.sources.storage import materialize as store_stage

MEASURES = reports.BILL_MEASURES
BILL_COLUMNS = ("export_id", "line_no", "trx_id", "tanggal", "tenant_id", "properti_id", *MEASURES)


def run_timestamp() -> datetime:
    """Load time of a run: now, in UTC, to the second, without a zone."""
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


# ---------------------------------------------------------------- bills


def bill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill export rows as records: footers and junk ids dropped, ids as bigint."""
    return reports.read_bill_export(tables.bill_rows(spark, data_dir))


def fault_free_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill records with meter-fault notes nulled in the three measures."""
    return cleaning.null_fault_tokens(bill_records(spark, data_dir))


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill records with the three measures parsed into decimal(18,4)."""
    return cleaning.parse_locale_numbers(fault_free_records(spark, data_dir))


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bill per trx_id: the row last in file order."""
    return cleaning.dedup_keep_last(parsed_records(spark, data_dir)).select(*BILL_COLUMNS)


def repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated bills with electricity made non-negative."""
    return cleaning.repair_negatives(latest_records(spark, data_dir))


def imputed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, repaired bills with missing measures set to exact medians."""
    repaired = cleaning.materialize(repaired_records(spark, data_dir))
    return cleaning.impute_median(repaired).select(*BILL_COLUMNS)


def capped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed bills with electricity clipped at 50,000 kWh."""
    return cleaning.cap_outliers(imputed_records(spark, data_dir))


def dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped bills with the bill date parsed."""
    return cleaning.parse_mixed_dates(capped_records(spark, data_dir))


def clean_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole bill cleaning: one clean bill per trx_id."""
    return cleaning.clean_bills(bill_records(spark, data_dir)).select(*BILL_COLUMNS)


def approx_usage_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the three measures, one pass, bounded memory."""
    return medians.approx_medians(repaired_records(spark, data_dir), MEASURES)


def usage_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electricity and water charges of each clean bill, unrounded."""
    return billing.usage_charges(clean_bills(spark, data_dir)).select(
        "trx_id", "tagihan_listrik", "tagihan_air")


def service_and_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service charge and street-lighting tax of each clean bill, unrounded."""
    priced = billing.service_and_tax(billing.usage_charges(clean_bills(spark, data_dir)))
    return priced.select("trx_id", "service_charge", "pajak_pju")


def bill_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cost of each clean bill, from unrounded parts."""
    return billing.price_bills(clean_bills(spark, data_dir)).select("trx_id", "biaya_akhir")


def price_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bills with all five money measures, unrounded."""
    priced = billing.price_bills(clean_bills(spark, data_dir))
    return priced.select("trx_id", *[c for c in BILL_COLUMNS if c != "trx_id"],
                         "tagihan_listrik", "tagihan_air", "service_charge", "pajak_pju",
                         "biaya_akhir")


def round_for_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced bills with each measure rounded to its stored type."""
    rounded = billing.round_for_storage(billing.price_bills(clean_bills(spark, data_dir)))
    return rounded.select("trx_id", *billing.FACT_MEASURES)


# ---------------------------------------------------------------- tenants and units


def tenant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant export text parsed into string tenant records."""
    return reports.read_tenant_report(tables.tenant_lines(spark, data_dir))


def tenant_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per tenant id, tenant exports applied in export order."""
    return tenants.tenant_master_merge(tenant_records(spark, data_dir))


def standardized_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant master with sector typos repaired and a changed flag."""
    master = tenant_master(spark, data_dir).select("tenant_id", *tenants.TENANT_ATTRIBUTES)
    return cleaning.standardize_labels(master)


def named_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized tenants with the placeholder name where none was given."""
    return cleaning.fill_missing_label(standardized_tenants(spark, data_dir).drop("changed"))


def tenant_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant dimension."""
    return tenants.build_tenant_dim(tenant_master(spark, data_dir))


def unit_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property unit dimension."""
    return units.build_unit_dim(tables.unit_register(spark, data_dir))


# ---------------------------------------------------------------- star schema


class StarBuild:
    """The built (not yet stored) warehouse tables of one run.

    Clean bills are computed and stored once; the dimensions and the fact are
    built from them on first use, so a report pays only for what it reads.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, loaded_at: datetime | None = None,
                 bills: DataFrame | None = None, tenant_text: DataFrame | None = None,
                 register: DataFrame | None = None, numbered: bool = False):
        """Build from the tables of ``data_dir``, or from the given raw DataFrames.

        ``numbered`` stores the clean bills in file order, for jobs that need fact ids.
        """
        self.spark = spark
        self.data_dir = data_dir
        self.loaded_at = loaded_at or run_timestamp()
        bills = bills if bills is not None else tables.bill_rows(spark, data_dir)
        self._tenant_text = tenant_text
        self._register = register
        self.numbered = numbered
        self.clean = cleaning.clean_bills(reports.read_bill_export(bills), placed=numbered)
        self._stamped: DataFrame | None = None

    @cached_property
    def date_dim(self) -> DataFrame:
        # Read by several joins: stored once.
        return store_stage(star.build_date_dim(self.clean), "date-dim")

    @cached_property
    def tenant_dim(self) -> DataFrame:
        text = self._tenant_text if self._tenant_text is not None else tables.tenant_lines(
            self.spark, self.data_dir)
        # Read by size checks and joins: stored once.
        return store_stage(tenants.build_tenant_dim(
            tenants.tenant_master_merge(reports.read_tenant_report(text))), "tenant-dim")

    @cached_property
    def unit_dim(self) -> DataFrame:
        register = self._register if self._register is not None else tables.unit_register(
            self.spark, self.data_dir)
        return units.build_unit_dim(register)

    @cached_property
    def fact_rows(self) -> DataFrame:
        places = PLACE if self.numbered else ()
        return star.build_fact(self.clean, self.date_dim, (*cleaning.FILE_ORDER, *places))

    def unstamped_fact(self) -> DataFrame:
        """Fact rows with the load time but without serial ids (for summaries)."""
        return self.fact_rows.withColumn(
            "etl_loaded_at", F.lit(self.loaded_at).cast("timestamp_ntz"))

    def fact(self) -> DataFrame:
        """Stamped fact rows: serial ids in file order and the load time."""
        if self._stamped is None:
            if self.numbered:
                ids = numbered(self.fact_rows, "id_fakta_tagihan", stored=self.clean)
                self._stamped = star.with_load_time(ids, self.loaded_at)
            else:
                self._stamped = star.stamp_fact(self.fact_rows, self.loaded_at)
        return self._stamped

    def tables(self) -> dict[str, DataFrame]:
        """The four warehouse tables by name."""
        return {
            "dim_waktu": self.date_dim,
            "dim_tenant": self.tenant_dim,
            "dim_unit_properti": self.unit_dim,
            "fact_tagihan_utilitas": self.fact(),
        }


def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the clean bills."""
    return star.build_date_dim(cleaning.clean_bills(bill_records(spark, data_dir)))


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean bill with the surrogate key of its date."""
    b = StarBuild(spark, data_dir)
    return star.lookup_date_key(b.clean, b.date_dim).select("trx_id", "tanggal", "id_waktu")


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows: three keys and seven rounded measures per clean bill."""
    b = StarBuild(spark, data_dir)
    return b.fact_rows.select(*star.FACT_KEYS, *billing.FACT_MEASURES)


def stamp_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with serial ids in file order and one load timestamp."""
    return StarBuild(spark, data_dir, numbered=True).fact()


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-joined dashboard rows."""
    b = StarBuild(spark, data_dir)
    return star.dashboard(b.unstamped_fact(), b.date_dim, b.tenant_dim, b.unit_dim)


def join_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined to the date and tenant dimensions."""
    b = StarBuild(spark, data_dir, numbered=True)
    return star.sector_rows(b.fact(), b.date_dim, b.tenant_dim)


# ---------------------------------------------------------------- summaries


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was billed each quarter."""
    b = StarBuild(spark, data_dir)
    return marts.quarterly_summary(b.fact_rows, b.date_dim)


def sector_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills, usage and revenue per month and sector."""
    b = StarBuild(spark, data_dir)
    return marts.sector_monthly_summary(b.fact_rows, b.date_dim, b.tenant_dim)


def order_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector-month summary in calendar order."""
    return marts.order_by_period(sector_monthly_summary(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants with bills, bills and revenue per country of origin."""
    b = StarBuild(spark, data_dir)
    return marts.country_summary(b.fact_rows, b.tenant_dim)


def tenant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills and total billed per tenant as named."""
    b = StarBuild(spark, data_dir)
    return marts.tenant_totals(b.fact_rows, b.tenant_dim)


def top_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tenant groups with the largest total billed."""
    return marts.top_tenants(tenant_totals(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month within quarter, over dashboard rows."""
    b = StarBuild(spark, data_dir)
    return marts.monthly_revenue(b.fact_rows, b.date_dim, b.tenant_dim, b.unit_dim)


def unit_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units billed, bills, usage and revenue per year and unit type."""
    b = StarBuild(spark, data_dir)
    return marts.unit_type_summary(b.fact_rows, b.date_dim, b.unit_dim)


def unit_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, occupied and vacant units and the occupancy ratio per unit type."""
    b = StarBuild(spark, data_dir)
    return marts.unit_occupancy(b.fact_rows, b.unit_dim)


def capacity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-months whose electricity exceeds what the unit's connection can deliver."""
    bills = cleaning.parse_mixed_dates(repaired_records(spark, data_dir))
    return marts.capacity_pressure(bills, unit_dim(spark, data_dir))


def approx_active_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills and approximate distinct tenants per quarter."""
    b = StarBuild(spark, data_dir)
    return marts.approx_active_tenants(b.fact_rows, b.date_dim)


# ---------------------------------------------------------------- quality


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning found and changed at each stage, with the medians used."""
    from meterline.functions.text import whole_number
    from meterline.operators import quality

    raw = tables.bill_rows(spark, data_dir)
    records = reports.read_bill_export(raw)
    latest = cleaning.materialize(
        cleaning.dedup_keep_last(cleaning.parse_locale_numbers(cleaning.null_fault_tokens(records))))
    repaired = cleaning.repair_negatives(latest)
    used = medians.exact_medians(repaired, MEASURES)
    changed = cleaning.standardize_labels(tenant_master(spark, data_dir))
    median_of = {"pemakaian_listrik": "median_electricity", "pemakaian_air": "median_water",
                 "service_charge_base": "median_service_charge"}
    elec = F.coalesce(F.abs(F.col("pemakaian_listrik")),
                      F.lit(used["pemakaian_listrik"]).cast("decimal(18,4)"))
    n, key = F.count(F.lit(1)), whole_number("trx_id")
    return quality.metric_table(
        tenant_records(spark, data_dir).agg(n.alias("tenant_rows")),
        changed.agg(F.count_if("changed").alias("sector_typos"),
                    F.count_if(F.col("nama_perusahaan").isNull()).alias("null_names")),
        raw.agg(F.count(key).alias("bill_rows_read"), (n - F.count(key)).alias("dropped_bill_rows"),
                F.count(key).alias("duplicate_bills")),
        latest.agg(
            # Added to the rows read: what deduplication dropped.
            (-n).alias("duplicate_bills"),
            F.count_if(F.col("pemakaian_listrik") < 0).alias("negative_electricity"),
            F.count_if(F.col("pemakaian_listrik").isNull()).alias("null_electricity"),
            F.count_if(F.col("pemakaian_air").isNull()).alias("null_water"),
            F.count_if(F.col("service_charge_base").isNull()).alias("null_service_charge"),
            *[F.max(F.lit(used[c]).cast("decimal(28,4)")).alias(median_of[c]) for c in MEASURES],
            F.count_if(elec > F.lit(cleaning.ELECTRICITY_CAP)).alias("capped_electricity"),
            n.alias("fact_rows")))


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills whose electricity or water reading is far from the unit's typical month."""
    from meterline.operators import quality

    bills = cleaning.materialize(cleaning.parse_mixed_dates(repaired_records(spark, data_dir)))
    return quality.usage_anomalies(bills)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the four built warehouse tables."""
    from meterline.operators import quality

    return quality.check_constraints(StarBuild(spark, data_dir, numbered=True).tables())


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose key has no row in its dimension, per key."""
    from meterline.operators import quality

    t = StarBuild(spark, data_dir, numbered=True).tables()
    return quality.find_orphans(t["fact_tagihan_utilitas"], t)


def trx_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill ids carried by more than one different bill row."""
    from meterline.operators import quality

    return quality.trx_id_collisions(bill_records(spark, data_dir))


def late_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bills reported in a later month's file."""
    from meterline.operators import quality

    return quality.late_bills(clean_bills(spark, data_dir), tables.export_log(spark, data_dir))


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files delivered more than once, with the surplus rows."""
    from meterline.operators import quality

    return quality.resent_exports(tables.export_log(spark, data_dir),
                                  [tables.bill_rows(spark, data_dir), tables.tenant_lines(spark, data_dir)])


def export_footer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footer counts of every export file against the data rows received."""
    from meterline.operators import quality

    lines = tables.tenant_lines(spark, data_dir)
    return quality.export_footer_reconcile(
        reports.parse_tenant_lines(lines), tables.bill_rows(spark, data_dir),
        tables.export_log(spark, data_dir), lines.select("export_id"))


# ---------------------------------------------------------------- exports


def format_locale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bill measures rendered as Indonesian number text."""
    from meterline.functions.numbers import format_locale_number

    clean = clean_bills(spark, data_dir)
    return clean.select(
        "trx_id",
        format_locale_number("pemakaian_listrik").alias("listrik_text"),
        format_locale_number("pemakaian_air").alias("air_text"),
        format_locale_number("service_charge_base", "Rp. ").alias("service_text"))


TENANT_REPORT_TITLES = ("DAFTAR TENANT KAWASAN INDUSTRI", "Sumber: dimensi tenant gudang data")
TENANT_REPORT_FOOTERS = ("=== SELESAI ===", "Jumlah tenant: {n}")


def export_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the tenant dimension as one report file and return its numbered lines.

    The file goes to ``path``, by default a new folder under the session's
    warehouse folder.
    """
    import uuid

    from meterline.sources.storage import default_warehouse_root

    dim = tenant_dim(spark, data_dir)
    lines = store_stage(reports.render_report(spark, dim, ["id_tenant"], TENANT_REPORT_TITLES,
                                              TENANT_REPORT_FOOTERS), "report")
    target = path or f"{default_warehouse_root(spark)}/reports/tenants-{uuid.uuid4().hex}"
    reports.write_report_file(lines, target)
    return lines


# ---------------------------------------------------------------- leases


def allocate_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unit per tenant, of the class its sector needs."""
    from meterline.operators import leasing

    return leasing.allocate_units(tenant_dim(spark, data_dir), unit_dim(spark, data_dir))


def add_second_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """First leases plus second leases for a tenth of the tenants."""
    from meterline.operators import leasing

    units_ = unit_dim(spark, data_dir)
    first = cleaning.materialize(leasing.allocate_units(tenant_dim(spark, data_dir), units_))
    return leasing.add_second_leases(first, units_)


def billing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly bills of every lease over the billing period."""
    from meterline.operators import leasing

    return leasing.billing_schedule(cleaning.materialize(add_second_leases(spark, data_dir)))
