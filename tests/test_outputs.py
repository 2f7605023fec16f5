"""Models and outputs that a book refers to, request documents, and the rejects of
streamed schedules. All names and values are made up."""

from __future__ import annotations

from pathlib import Path
from xml.etree import ElementTree

from creditloom.plans.instruments import instruments_without_parent
from creditloom.plans.outputs import describe_output_rows, select_output_rows, write_output_requests
from creditloom.sources.book import read_book

ENTITIES = [("issuer", "A", "GC", False), ("issuer", "M", "AGENCYMBS", True), ("instrument", "A.x", "GC", False),
            ("instrument", "B.y", "GCPD", False), ("instrument", "M.p", "AGENCYMBS", True)]


def described(spark, entities, requests):
    rows = spark.createDataFrame(entities, "level string, entity string, folder string, is_mbs boolean")
    asked = spark.createDataFrame(requests, "output_type string, folder string")
    return describe_output_rows(select_output_rows(rows, asked), "Root")


def test_requests_choose_and_describe_outputs(spark):
    got = described(spark, ENTITIES, [("CreditClass", "All"), ("Interest", "All"), ("TotalValue", "GCPD"), ("TotalValue", "GCPD"),
                                      ("TotalValue", "AGENCYMBS"), ("Unknown", "All")])
    assert sorted(map(tuple, got.collect())) == [
        ("CreditClass", "A", "Root.A.CreditClass", "CreditClass", False),
        ("Interest", "A.x", "Root.A.x.Interest", "Interest.Value", True),
        ("Interest", "B.y", "Root.B.y.Interest", "Interest.Value", True),
        ("Interest", "M.p", "Root.M.p.Interest", "InterestPrime", False),
        ("TotalValue", "B.y", "Root.B.y.RolledUpTotalValue", "RolledUpTotalValue", False)]


def test_one_valid_document_for_each_type(spark, tmp_path):
    names = [f'n{k:03d} <&"\'> é\n\t\x01' for k in range(300)]
    rows = described(spark, [("instrument", n, "GC", False) for n in names], [("Price", "All"), ("Interest", "GC")])
    counts = write_output_requests(rows.repartition(7), str(tmp_path / "requests"))
    assert sorted(map(tuple, counts.collect())) == [("Interest", 300), ("Price", 300)]
    for kind, inputs in (("Price", 0), ("Interest", 1)):
        [document] = Path(tmp_path, "requests", f"output_type={kind}").glob("part-*")
        root = ElementTree.fromstring(document.read_text(encoding="utf-8"))
        [file] = root
        assert root.tag == "output" and file.get("src") == f"Bond_{kind}.csv" and file[0].tag == "format"
        assert [p.get("id") for p in file[1:]] == [f"Root.{n}.{kind}".replace("\x01", "�") for n in names]
        assert {len(p) for p in file[1:]} == {inputs}


def test_entities_are_not_dealt_by_request(spark, capsys):
    """Nearly all entities are instruments, so one task would get them."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        described(spark, ENTITIES, [("Interest", "All"), ("TotalValue", "GC")]).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    dealt = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert dealt and all("entity#" in line for line in dealt)


def test_instruments_without_parent(spark, data_root):
    b = read_book(spark, f"{data_root}/odd", ("instruments", "issuers"))
    issuers = {r[0].strip() for r in b.issuers.select("counterpartyName").collect() if r[0]}
    names = {f"{r[0]}.{r[1]}" for r in b.instruments.select("counterpartyName", "instrumentName").collect() if None not in tuple(r)}
    got = {r.Name for r in instruments_without_parent(b).collect()}
    assert got == {n for n in names if n.split(".")[0].strip() not in issuers}
