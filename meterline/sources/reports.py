"""Report exports: parsing raw export text and writing report files.

Tenant master exports arrive as text lines: title lines, a blank line, a CSV
header, one CSV record per line, a blank line and footer lines, one of which
states a row count.  Bill exports arrive already split into cells, with their
footer lines as rows whose first cell holds the footer text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.text import csv_line, is_blank, strip_ws, whole_number
from meterline.sources.storage import materialize

TENANT_FIELDS: tuple[str, ...] = ("tenant_id", "nama_perusahaan", "sektor_industri", "asal_negara")
BILL_FIELDS: tuple[str, ...] = ("trx_id", "tanggal", "tenant_id", "properti_id",
                                "pemakaian_listrik", "pemakaian_air", "service_charge_base")
BILL_MEASURES: tuple[str, ...] = ("pemakaian_listrik", "pemakaian_air", "service_charge_base")

# Cell texts read as missing values, as spreadsheet and pandas exports write them.
NA_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_report_lines(spark: SparkSession, path: str | Sequence[str], log: DataFrame) -> DataFrame:
    """The numbered lines of report files: export_id, file_name, line_no and line.

    Large files are read in splits; a line's number is its place in its split
    after the lines of the splits before.  ``log`` (``export_id``,
    ``file_name``) names the export of each file, NULL for a file it lacks.
    """
    place = ["file", "split"]
    lines = materialize(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line")), "report-lines")
    splits = lines.groupBy(*place).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(*place, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    exports = log.groupBy("file_name").agg(F.min("export_id").alias("export_id"))
    return lines.join(starts, place).join(exports, "file_name", "left").select(
        "export_id", "file_name", (F.col("at") + F.col("shift") + 1).cast("int").alias("line_no"), "line")


def _null_if_na(c: Column, na_tokens: Sequence[str]) -> Column:
    return F.when(~(c.isin(*na_tokens) | (c == F.lit(""))), c)


def parse_tenant_lines(lines: DataFrame, title_lines: int = 3,
                       fields: Sequence[str] = TENANT_FIELDS,
                       na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Parse every line after the header of tenant export text.

    ``lines`` has ``export_id``, ``line_no`` and ``line``.  Lines up to
    ``title_lines`` are titles and the next one must be the header naming
    ``fields``; a file with another header fails the job.  Every later line
    is parsed as one CSV record (quoted fields may hold commas, a doubled
    quote stands for one quote); fields equal to an NA token become NULL and
    all other text is kept exactly.  Returns the original ``line``, the
    fields (the first one as bigint when it is a whole number) and
    ``is_record``, true for non-blank lines with a whole-number first field.
    Every line is handled on its own, so the work needs no shuffle.
    """
    header_no = title_lines + 1
    expected_header = ",".join(fields)
    header_ok = F.when(strip_ws("line") == F.lit(expected_header), F.lit(False)).otherwise(
        F.raise_error(F.concat(F.lit("unexpected tenant report header in export "),
                               F.col("export_id").cast("string"), F.lit(": "), F.col("line"))))
    # The header check sits inside the filter so that it cannot be pruned away.
    kept = lines.where((F.col("line_no") > header_no)
                       | ((F.col("line_no") == header_no) & header_ok))

    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    rec = F.from_csv(F.col("line"), schema.simpleString(),
                     {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    parsed = kept.select("export_id", "line_no", "line", rec.alias("r"))
    key = fields[0]
    out = parsed.select(
        F.col("export_id").cast("bigint").alias("export_id"),
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        whole_number(_null_if_na(F.col(f"r.{key}"), na_tokens)).alias(key),
        *[_null_if_na(F.col(f"r.{f}"), na_tokens).alias(f) for f in fields[1:]],
    )
    return out.withColumn("is_record", ~is_blank("line") & F.col(key).isNotNull())


def read_tenant_report(lines: DataFrame, title_lines: int = 3,
                       fields: Sequence[str] = TENANT_FIELDS,
                       na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Parse tenant export text lines into string tenant records.

    Skips titles, checks the header, drops blank and footer lines (a footer's
    first field is not a whole number).  One row per kept line; nothing is
    deduplicated or cleaned.
    """
    parsed = parse_tenant_lines(lines, title_lines, fields, na_tokens)
    return parsed.where("is_record").select("export_id", "line_no", *fields)


# ---------------------------------------------------------------- records over several lines

_PLACE = ["file", "split"]
_LINE_COUNTS = "export_id bigint, file string, split bigint, line string, nth int, quotes int, starts int, starts_open int"


def _count_in_splits(title_lines: int):
    """Adds to every line what its split holds up to it: lines, quotes and record starts.

    Whether a quoted cell is open where a split begins is not known yet, so
    record starts are counted for both cases.  Quotes in the titles don't count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, np.zeros(4, np.int64)
        for batch in batches:
            _, files, splits, lines = batch.columns
            places = list(zip(files.to_pylist(), splits.to_pylist(), strict=True))
            new = np.array([a != b for a, b in zip(places, [last, *places], strict=False)], bool)
            marks = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
            out = np.zeros((len(batch), 4), np.int64)
            edges = [*np.flatnonzero(new).tolist(), len(batch)]
            for a, b in zip([0, *edges], edges, strict=False):
                if a == b:
                    continue
                before = np.zeros(4, np.int64) if new[a] else carried
                nth = before[0] + np.arange(1, b - a + 1)
                some = np.where((nth <= title_lines) & (places[a][1] == 0), 0, marks[a:b])
                quotes = before[1] + np.cumsum(some)
                even = (quotes - some) % 2 == 0
                out[a:b] = np.stack([nth, quotes, before[2] + np.cumsum(even), before[3] + np.cumsum(~even)], 1)
                carried = out[b - 1]
            last = places[-1] if places else last
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int32()) for c in out.T)],
                                             names=[c.split()[0] for c in _LINE_COUNTS.split(", ")])

    return count


def _fewer_tasks(text: DataFrame, files: int) -> DataFrame:
    """Read many small files in fewer tasks than Spark plans, which is one for every 32 of them."""
    try:
        cores, planned = text.sparkSession.sparkContext.defaultParallelism, text.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as planned.
        return text
    return text.coalesce(max(4 * cores, planned // 16)) if planned < files else text


def _whole_records(text: DataFrame, title_lines: int) -> DataFrame:
    """The records of report files, line breaks in quoted cells included, in the split where each begins.

    ``record`` numbers a file's records from 1, titles included.
    """
    lines = materialize(text.mapInArrow(_count_in_splits(title_lines), _LINE_COUNTS), "report-lines")
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy(*_PLACE).agg(*[F.max(c).alias(c) for c in ("quotes", "starts", "starts_open")])
              .withColumn("open", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
              .withColumn("own", F.when(F.col("open"), F.col("starts_open")).otherwise(F.col("starts")))
              .select(*_PLACE, "open", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("earlier")))
    placed = lines.join(splits, _PLACE).select(
        "export_id", *_PLACE, "nth", "line",
        (F.col("earlier") + F.when(F.col("open"), F.col("starts_open")).otherwise(F.col("starts"))).alias("record"),
        ((F.col("quotes") + F.col("open").cast("int")) % 2 == 1).alias("goes_on"),
        F.when((F.col("nth") > title_lines) | (F.col("split") > 0), F.regexp_count("line", F.lit('"')) % 2 == 1)
         .otherwise(F.lit(False)).alias("odd"))
    # A line of its own neither opens nor continues a quoted cell; only the others are brought together.
    alone = ~F.col("goes_on") & ~F.col("odd")
    parts = F.sort_array(F.collect_list(F.struct("split", "nth", "line")))
    joined = placed.where(~alone).groupBy("export_id", "file", "record").agg(parts.alias("parts")).select(
        "export_id", "file", F.col("parts")[0]["split"].alias("split"), "record",
        F.array_join("parts.line", "\n").alias("line"))
    return placed.where(alone).select("export_id", *_PLACE, "record", "line").unionByName(joined)


def open_bill_reports(spark: SparkSession, path: str | Sequence[str], title_lines: int = 4,
                      fields: Sequence[str] = BILL_FIELDS, na_tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """The bill records of report files as delivered, each in a folder ``export_id=<id>``.

    A file has title lines, a header naming ``fields``, CSV records and a footer.
    Quoted cells may hold commas, doubled quotes and line breaks, also where a
    large file is split: every split counts its quotes, and the counts before it
    tell whether it begins inside a cell.  Records whose ``trx_id`` is no whole
    number (footer, blank lines) are left out; the others are numbered by
    ``record_no`` in each file.  Cells that are empty or an NA token become NULL,
    all other text is kept.  A file without the expected header raises an error.
    """
    text = spark.read.option("lineSep", "\n").text(path)  # lists the files, once
    files = len(text.inputFiles())
    lines = text.select(F.col("export_id").cast("bigint").alias("export_id"), F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))
    records = materialize(_whole_records(_fewer_tasks(lines, files), title_lines), "report-records")
    titled = records.groupBy("file").agg(F.max(F.when(F.col("record") == title_lines + 1, F.rtrim("line"))).alias("header"))
    titled = titled.withColumn("ok", F.coalesce(F.col("header") == ",".join(fields), F.lit(False)))
    # Empty files have no records, so the files with a header are counted against the listing.
    if titled.where("ok").count() < files:
        wrong = [r["file"] for r in titled.where("NOT ok").limit(3).collect()]
        raise ValueError(f"no header {','.join(fields)} in {wrong or 'an empty file'}")
    cells = F.from_csv(F.regexp_replace("line", "\r$", ""), ", ".join(f"{f} string" for f in fields),
                       {"quote": '"', "escape": '"', "multiLine": "true"})
    bills = (records.where(F.col("record") > title_lines + 1).select("export_id", *_PLACE, "record", cells.alias("c"))
             .withColumn("trx_id", whole_number("c.trx_id")).where("trx_id IS NOT NULL"))
    # Numbered within each split, after the records of the splits before.
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    earlier = bills.groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("n")).select(
        *_PLACE, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    nth = F.row_number().over(Window.partitionBy(*_PLACE).orderBy("record"))
    return bills.withColumn("nth", nth).join(earlier, _PLACE).select(
        "export_id", (F.col("earlier") + F.col("nth")).cast("int").alias("record_no"), "trx_id",
        *[(whole_number(f"c.{f}") if f in ("tenant_id", "properti_id") else _null_if_na(F.col(f"c.{f}"), na_tokens))
          .alias(f) for f in fields if f != "trx_id"])


def read_bill_export(rows: DataFrame,
                     order: Sequence[str] = ("export_id", "line_no")) -> DataFrame:
    """Turn bill export rows into bill records.

    Keeps a row only when its ``trx_id``, trimmed, is a whole number within
    bigint; that drops footer rows and ids such as ``'3000012345.5'``.  Tenant
    and unit ids get the same test, else NULL.  Dates and measures stay text.
    Exact repeats (files delivered twice) stay repeated.  The ``order``
    columns, which give the file order, are carried unchanged.
    """
    return (
        rows.select(
            *[F.col(c) for c in order],
            whole_number("trx_id").alias("trx_id"),
            F.col("tanggal"),
            whole_number("tenant_id").alias("tenant_id"),
            whole_number("properti_id").alias("properti_id"),
            *[F.col(m) for m in BILL_MEASURES],
        )
        .where(F.col("trx_id").isNotNull())
    )


def render_report(spark: SparkSession, df: DataFrame, order_by: Sequence[str],
                  titles: Sequence[str], footers: Sequence[str]) -> DataFrame:
    """Lay out a table as report lines: titles, header, CSV rows, blank, footers.

    Returns ``(line_no int, line string)``.  Data rows are numbered in
    ``order_by`` order with a distributed serial number, so no task holds the
    whole table.  In ``footers`` the text ``{n}`` stands for the row count.
    """
    from meterline.operators.serial import with_serial_id

    cols = df.columns
    body = df.select(*order_by, csv_line(*cols).alias("line"))
    numbered = with_serial_id(body, list(order_by), "_seq")
    n_titles = len(titles)
    data = numbered.select(
        (F.col("_seq") + F.lit(n_titles + 1)).cast("int").alias("line_no"), "line")

    count = numbered.agg(F.count(F.lit(1)).alias("n"))
    head = [(i + 1, t) for i, t in enumerate(titles)] + [(n_titles + 1, ",".join(cols))]
    head_df = spark.createDataFrame(head, "line_no int, line string")
    tail = count.select(F.explode(F.array(*[
        F.struct(
            (F.col("n") + F.lit(n_titles + 2 + j)).cast("int").alias("line_no"),
            F.replace(F.lit(text), F.lit("{n}"), F.col("n").cast("string")).alias("line"))
        for j, text in enumerate([""] + list(footers))
    ])).alias("t")).select("t.line_no", "t.line")
    return head_df.unionByName(data).unionByName(tail)


def write_report_file(report: DataFrame, path: str, parts: int = 1) -> None:
    """Write report lines as UTF-8 text under ``path``, in line order.

    With ``parts=1`` the report is one file, which means the final write runs
    in one task (every step before it stays distributed).  For very large
    reports pass ``parts > 1``: lines are range-partitioned by number, so the
    part files, taken in name order, hold consecutive lines and concatenate
    to the same report.
    """
    ordered = (report.repartitionByRange(parts, "line_no") if parts > 1 else report.repartition(1))
    (ordered.sortWithinPartitions("line_no")
            .select("line")
            .write.mode("errorifexists")
            .option("lineSep", "\n")
            .text(path))
