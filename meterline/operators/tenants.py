"""Tenant master: merging exports into current records, and the tenant dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.cleaning import FILE_ORDER, fill_missing_label, standardize_labels

TENANT_ATTRIBUTES: tuple[str, ...] = ("nama_perusahaan", "sektor_industri", "asal_negara")
MASTER_COLUMNS: tuple[str, ...] = ("tenant_id", *TENANT_ATTRIBUTES, "first_export_id", "last_export_id")


def upsert_latest(current: DataFrame | None, incoming: DataFrame, key: str,
                  order: Sequence[str], keep_min: Sequence[str] = ()) -> DataFrame:
    """Apply ``incoming`` rows to ``current`` rows: per key the latest in ``order`` wins.

    Both sides have the same columns.  Columns in ``keep_min`` keep their
    smallest value instead (for example the first export a key came from).
    Applying the same rows twice changes nothing, and applying batches one
    after another equals applying their union at once.  The grouped
    ``max_by`` pre-aggregates in every map task, so a heavily repeated key
    never reaches one task as a whole.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    others = [c for c in rows.columns if c != key and c not in keep_min]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return (rows.groupBy(key)
                .agg(latest.alias("_v"), *[F.min(c).alias(c) for c in keep_min])
                .select(*[F.col(key) if c == key else
                          (F.col(c) if c in keep_min else F.col("_v." + c)).alias(c)
                          for c in rows.columns]))


def tenant_records_for_merge(records: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Shape tenant export records for merging into the stored master."""
    return records.select(
        "tenant_id", *TENANT_ATTRIBUTES,
        F.col("export_id").alias("first_export_id"),
        F.col("export_id").alias("last_export_id"),
        *[F.col(c).alias(f"_o_{c}") for c in order])


def merge_tenant_batch(master: DataFrame | None, batch: DataFrame,
                       order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Merge shaped tenant records into a master of the same shape.

    Each record overwrites all attributes of its tenant, NULLs included, when
    it is later in ``order`` than the stored one; the first export id keeps
    its smallest value.
    """
    return upsert_latest(master, batch, "tenant_id", [f"_o_{c}" for c in order],
                         keep_min=("first_export_id",))


def tenant_master_merge(records: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One current record per tenant id from all tenant export records.

    Equal to merging the exports one by one in ``order`` (see
    ``merge_tenant_batch``): the last record of a tenant wins, also for a
    tenant listed twice in one export, and a tenant missing from later change
    exports keeps its last values.
    """
    merged = merge_tenant_batch(None, tenant_records_for_merge(records, order), order)
    return merged.select(*MASTER_COLUMNS)


def build_tenant_dim(master: DataFrame) -> DataFrame:
    """Tenant dimension: standardized sector, placeholder name, country as given."""
    cleaned = fill_missing_label(standardize_labels(master, changed_col=None))
    return cleaned.select(
        F.col("tenant_id").alias("id_tenant"),
        "nama_perusahaan", "sektor_industri", "asal_negara")
