"""Small corpora made up for the tests, with the rows that real ones surprise with."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id bigint, text string, source string, row string, ids int, lines string, score double"


def make(spark, rows) -> DataFrame:
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, s, "x", 1, "y", 0.5) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def words() -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choice("abcdefghijklmnoprstuvé") for _ in range(draw.randint(2, 9))) for _ in range(400)]


@pytest.fixture(scope="session")
def texts(words) -> dict[int, str | None]:
    draw = random.Random(6)
    line = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    shared = [line(9) for _ in range(4)]
    out: dict[int, str | None] = {i: "\n".join([line(draw.randint(3, 30)) for _ in range(draw.randint(1, 6))]
                                              + draw.sample(shared, draw.randint(0, 3))) for i in range(1, 60)}
    out |= {60: None, 61: "", 62: " \n\n\t ", 63: out[5], 64: out[5] + " More.", 65: "word " * 400,
            66: "a  b\tc \r\n  D  ", 67: "\n".join(out[i] or "" for i in range(1, 40)), 68: "é😀▁ x", 69: "one two"}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts) -> DataFrame:
    return make(spark, [(i, t, None if i % 7 == 0 else f"s{i % 3 * (i % 2)}") for i, t in texts.items()]).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make(spark, [])
