"""Tests for failure recovery, micro-batch replay and table maintenance in streaming jobs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_data
from tests.support import (
    collect_multiset,
    make_change,
    event,
    make_df,
    make_bronze_rows,
    make_line,
    collect_list,
)
from tillroll import schemas
from tillroll.jobs import ingest, quality_checks, serving, silver, totals
from tillroll.jobs.home import Home
from tillroll.plans import streams
from tillroll.sources import csv_files
from tillroll.sources.tables import Table
from tillroll.streaming import from_changes, from_events
from tillroll.streaming.medallion import Medallion

FIRST_BATCH = make_bronze_rows([event("1"), event("1", "TEA"), event("2"), event(None)])
SECOND_BATCH = make_bronze_rows(
    [event("2", batch_id=2, country="Spain"), event("C3", batch_id=2, quantity="-1")]
)
FEED_VERSIONS = [
    [
        make_change(1, "insert", make_line("1")),
        make_change(1, "insert", make_line("2")),
    ],
    [
        make_change(2, "delete", make_line("1")),
        make_change(2, "insert", make_line("3", quantity=4)),
    ],
]


class FileStreamSource:
    """A Parquet directory that tests append rows to, and the streaming DataFrame that reads it."""

    def __init__(self, spark, source_dir: Path, schema: str = schemas.BRONZE):
        source_dir.mkdir()
        self.drop = (
            lambda rows: make_df(spark, schema, rows)
            .write.mode("append")
            .parquet(str(source_dir))
        )
        self.stream = spark.readStream.schema(schema).parquet(str(source_dir))


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


def write_landing_file(home, filename, *events):
    records = (
        {field: row[field.lower()] for field in schemas.EVENT_FIELDS} for row in events
    )
    temp_file = Path(home.landing, f"{filename}.tmp")
    temp_file.parent.mkdir(parents=True, exist_ok=True)
    temp_file.write_text("\n".join(map(json.dumps, records)))
    temp_file.rename(temp_file.with_suffix(""))


def assert_both_batches_count_once(home):
    assert home.bronze.read().count() == 6
    assert collect_multiset(silver.feed(home), "change_type") == {
        "insert": 4,
        "update_preimage": 1,
        "update_postimage": 1,
    }
    invoices = collect_multiset(
        totals.invoices(home), "invoice_no", "country", "amount"
    )
    assert invoices == collect_multiset(
        [("1", "France", 10.0), ("2", "Spain", 5.0), ("C3", "France", -2.5)]
    )
    assert collect_multiset(
        totals.products(home), "stock_code", "revenue", "units"
    ) == collect_multiset([("MUG", 7.5, 3), ("TEA", 5.0, 2)])
    assert collect_multiset(home.quality_runs.read(), "batch_id") == {1: 9, 2: 9}
    assert collect_multiset(quality_checks.control(home), "batches", "total") == {
        (2, 6): 9
    }
    payload = serving.payload(home)
    assert (payload["version"], payload["overview"]["total_revenue"]) == (2, 15.0)


def test_medallion_recovers_from_failure_after_each_write(
    spark, home, inbox, monkeypatch
):
    inbox.drop(FIRST_BATCH)
    Medallion(home).drain(inbox.stream)
    inbox.drop(SECOND_BATCH)
    original_write = Table.write

    for table_name in (
        "events",
        "lines",
        "invoices",
        "kpi_totals",
        "products",
        "runs",
        "control",
        "snapshot",
    ):

        def write_then_fail(table, *args, fail_after=table_name, **kwargs):
            original_write(table, *args, **kwargs)
            if table.name == fail_after:
                raise OSError(f"stopped after {fail_after}")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped after"
        ):
            patch.setattr(Table, "write", write_then_fail)
            patch.setattr(
                "tillroll.streaming.medallion.run_together", one_after_another
            )
            patch.setattr("tillroll.jobs.totals.run_together", one_after_another)
            Medallion(Home(spark, home.path)).drain(inbox.stream)

    Medallion(Home(spark, home.path)).drain(inbox.stream)
    assert_both_batches_count_once(home)


def one_after_another(spark, *actions):
    return [action() for action in actions]


def test_empty_batch_writes_no_tables(home, inbox):
    inbox.drop([])
    Medallion(home).drain(inbox.stream)
    assert [path.name for path in Path(home.path).iterdir()] == ["checkpoints"]


def test_maintenance_runs_when_due_and_failure_does_not_stop_stream(
    home, inbox, monkeypatch, caplog
):
    def fail_rewrite(*args):
        raise OSError("disk full")

    monkeypatch.setattr(home.products, "rewrite", fail_rewrite)
    job = Medallion(home, maintain_every=2)
    inbox.drop(FIRST_BATCH)
    job.drain(inbox.stream)
    assert not home.invoices.latest().base
    inbox.drop(SECOND_BATCH)
    job.drain(inbox.stream)

    assert not home.invoices.latest().changes and not home.silver.latest().changes
    assert "maintenance of products failed" in caplog.text
    assert_both_batches_count_once(home)


def test_listing_failure_during_maintenance_does_not_stop_stream(
    home, inbox, monkeypatch, caplog
):
    def fail_listing(*args):
        raise OSError("no listing")

    monkeypatch.setattr(csv_files, "replaced", fail_listing)
    inbox.drop(make_bronze_rows([event("A||B", "X"), event("A", "B||X")]))
    Medallion(home, maintain_every=1).drain(inbox.stream)
    assert "upkeep failed" in caplog.text

    # The two lines share a line_key, and every table counts both.
    assert home.silver.count() == silver.lines(home).count() == 2
    assert (
        collect_list(totals.invoices(home), "amount")
        == collect_list(totals.products(home), "revenue")
        == [5.0, 5.0]
    )


def test_snapshot_reflects_updates_without_full_invoice_scan(
    spark, home, inbox, tmp_path, monkeypatch
):
    later_order_fields = {
        "invoicedate": "2024-08-01 12:00:00",
        "customername": "Zed",
        "country": "Spain",
    }
    inbox.drop(
        make_bronze_rows(
            [event("1"), event("2", **later_order_fields), event("3", customerid="9")]
        )
    )
    Medallion(home).drain(inbox.stream)
    updated_fields = {"batch_id": 2, "customerid": "8", "country": "EIRE"}
    inbox.drop(
        make_bronze_rows(
            [
                event("2", **later_order_fields | updated_fields),
                event("3", **updated_fields),
            ]
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(home.invoices, "read", None)
        Medallion(home).drain(inbox.stream)

    recomputed_home = Home(spark, str(tmp_path / "other"))
    quality_dfs = (home.quality_runs.read(), home.quality_control.read())
    serving.publish_snapshot(
        recomputed_home, totals.invoices(home), totals.products(home), *quality_dfs
    )
    incremental = serving.payload(home)
    recomputed = serving.payload(recomputed_home)
    assert all(
        incremental[key] == recomputed[key]
        for key in ("version", "overview", "country", "customers", "top_products")
    )
    assert [country["country"] for country in incremental["country"]] == [
        "EIRE",
        "France",
    ]
    customers = [tuple(customer.values()) for customer in incremental["customers"]]
    assert customers == [
        (8, "Zed", 10.0, 2, "2024-08-01"),
        (7, "Customer Seven", 5.0, 1, "2024-07-01"),
    ]


def test_restart_scenario_raises_if_no_failure_is_injected(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "_StopsBeforeGold", Medallion)
    with pytest.raises(RuntimeError, match="did not stop"):
        streams.stream_medallion_restart(spark, str(odd_data.write(tmp_path)))


def test_streaming_job_resumes_from_batch_jobs(home):
    write_landing_file(home, "1.json", *FIRST_BATCH)
    ingest.ingest_landed_files(home)
    silver.run(home)

    query = Medallion(home).start(every_seconds=0.2)
    try:
        write_landing_file(home, "2.json", *SECOND_BATCH)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_both_batches_count_once(home)


@pytest.mark.parametrize(
    "job_type, columns, expected",
    [
        (from_events.SilverUpsert, ["country"], {"France": 3, "Spain": 1}),
        (
            from_events.ProductTotals,
            ["stock_code", "revenue"],
            collect_multiset([("MUG", 7.5), ("TEA", 5.0)]),
        ),
        (
            from_events.DailyRevenue,
            ["lines", "units", "revenue"],
            collect_multiset([(3, 6, 15.0)]),
        ),
        (
            from_events.CountryRollup,
            [],
            collect_multiset([("France", 3, 7.5, 2), ("Spain", 1, 5.0, 1)]),
        ),
        (
            from_events.DashboardHistory,
            [],
            collect_multiset([(1, 15.0, 2, 7.5), (2, 15.0, 2, 7.5)]),
        ),
        (from_events.QualityControl, ["batches", "total"], {(2, 6): 9}),
        (
            from_events.CountryReach,
            [],
            collect_multiset([("France", 4, 1, 3), ("Spain", 1, 1, 1)]),
        ),
        (from_changes.CustomerRollup, [], collect_multiset([(7, 0.0, 15.0, 15.0, 2)])),
        (
            from_changes.Replica,
            ["invoice_no", "commit_version"],
            collect_multiset([("2", 1), ("3", 2)]),
        ),
        (
            from_changes.LiveDashboard,
            ["snapshot_version", "amount"],
            {(1, 10.0): 5, (2, 15.0): 5},
        ),
    ],
)
def test_micro_batch_replay_is_idempotent_after_maintenance(
    spark, home, tmp_path, job_type, columns, expected
):
    reads_change_feed = job_type.__module__ == from_changes.__name__
    source = FileStreamSource(
        spark,
        tmp_path / "inbox",
        schemas.LINE_CHANGE if reads_change_feed else schemas.BRONZE,
    )
    job = job_type(home, maintain_every=1, retain_hours=0)
    for rows in FEED_VERSIONS if reads_change_feed else (FIRST_BATCH, SECOND_BATCH):
        source.drop(rows)
        job.drain(source.stream)

    # Without its commit log entry, Spark treats the last micro-batch as incomplete and replays it.
    for commit_file in Path(home.checkpoint(job.name), "commits").glob("*1*"):
        commit_file.unlink()
    restarted_job = job_type(Home(spark, home.path))
    restarted_job.drain(source.stream)
    assert collect_multiset(restarted_job.result(), *columns) == expected
