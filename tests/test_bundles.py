"""Written bundles: order and number of files, templates, and reading back."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from creditloom.operators import indexing
from creditloom.plans.conversion import convert, write_converted
from creditloom.sources.book import read_book


@pytest.fixture(scope="module")
def converted(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("bundle") / "b")
    book = read_book(spark, f"{data_root}/odd")
    write_converted(book, out)
    return book, out


def file_rows(table: Path) -> tuple[list[str], list[list[str]]]:
    rows = []
    for part in sorted(table.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as f:
            header, *more = csv.reader(f)
            rows += more
    return header, rows


def test_files_follow_each_other_in_order(converted):
    for table in Path(converted[1]).glob("folder=*/table=*"):
        header, rows = file_rows(table)
        index = header.index("ParameterSetIndex") if "ParameterSetIndex" in header else None
        keys = [(r[0].encode(), int(r[index]) if index else 0) for r in rows]
        assert keys == sorted(keys), table
        assert len(list(table.glob("*.csv"))) <= 8


def test_tasks_have_ranges_of_names_so_that_payments_are_written_as_they_lie(converted, monkeypatch):
    monkeypatch.setattr(indexing, "TASK_ROWS", 20)
    made = convert(converted[0])
    assert made.in_ranges == {"principal", "coupon", "mean_lgd", "k"}
    for kind in made.in_ranges:
        tasks: dict[int, list] = {}
        for task, name, index in made.tables[kind].select(F.spark_partition_id(), "Name", "ParameterSetIndex").collect():
            tasks.setdefault(task, []).append((name.encode(), index))
        ends = [end for _, keys in sorted(tasks.items()) for end in (min(keys), max(keys))]
        assert len(tasks) > 1 and ends == sorted(ends), kind
    made.release()
