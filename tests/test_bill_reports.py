"""Bill report files with line breaks in cells, over several splits."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest

from meterline.sources import reports

HEADER = ",".join(reports.BILL_FIELDS)


def _write(folder: str, export_id: int, text: str) -> None:
    os.makedirs(f"{folder}/export_id={export_id}")
    with open(f"{folder}/export_id={export_id}/report.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _report(rows: list[list[str]]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    return f'LAPORAN "TAGIHAN\nPeriode\nx\n\n{HEADER}\n{out.getvalue()}\nJumlah data: {len(rows)}\n'


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_records_over_lines_and_splits(spark, scratch, split_bytes):
    draw = random.Random(4)
    folder, expected = tempfile.mkdtemp(prefix="bills-", dir=scratch), []
    # Notes made up for the test, with every character that needs quotes.
    notes = ["Rusak", 'a "b"\nc', "\n\n\n", "x,y\r\nz", ' edge ', '"', "1.200,50", "N/A", "", "\n" * 90 + '"', "é\r"]
    for export_id in (1, 2, 30):
        rows = [[str(draw.choice([i, i, f"{i}.5"])), "2024-01-05", str(i + 7), "unit", *draw.choices(notes, k=3)]
                for i in range(80 * (export_id != 2))]
        _write(folder, export_id, _report(rows))
        kept = [r for r in rows if r[0].isdigit()]
        null = lambda v: None if v in ("", "N/A") else v
        expected += [(export_id, n, int(r[0]), r[1], int(r[2]), None, *map(null, r[4:])) for n, r in enumerate(kept, 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = reports.open_bill_reports(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected


@pytest.mark.parametrize("text", ["", "one\n", f"a\nb\nc\n\n{HEADER},more\n1,,,,,,\n"])
def test_a_file_without_its_header_fails(spark, scratch, text):
    folder = tempfile.mkdtemp(prefix="bills-", dir=scratch)
    _write(folder, 1, _report([["1"] * 7]))
    _write(folder, 2, text)
    with pytest.raises(ValueError, match="export_id=2" if text else "empty file"):
        reports.open_bill_reports(spark, folder)
