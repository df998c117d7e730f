"""Tests for silver merges, the resulting change feed and the incremental totals built from it."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    NOON,
    collect_multiset,
    bronze,
    make_change,
    event,
    make_df,
    make_line,
    lines,
    collect_list,
    get_physical_plan,
)
from tillroll import schemas
from tillroll.jobs import ingest, maintenance, silver, totals
from tillroll.jobs.home import Home
from tillroll.operators import changes, gold
from tillroll.sources import files
from tillroll.sources.keyed_tables import FeedExpired
from tillroll.streaming.from_changes import Subscriber

LAST_YEAR = datetime(2023, 5, 1)


def test_merge_upserts_and_is_idempotent(spark, home):
    colliding_line = make_line(
        "old", invoice_ts=LAST_YEAR, line_key=make_line("3")["line_key"]
    )
    silver.import_keyed_lines(
        home,
        lines(
            spark,
            make_line("1"),
            make_line("kept", invoice_ts=LAST_YEAR),
            colliding_line,
        ),
    )
    maintenance.compact(home.silver)
    events_df = bronze(
        spark,
        event("1", country=None),
        event("2"),
        event("3"),
        event("invalid", quantity="0"),
    )

    assert (
        silver.merge_events(home, events_df)
        == silver.merge_events(home, events_df)
        == 4
    )
    expected_df = lines(
        spark,
        make_line("1", country=None),
        make_line("2"),
        make_line("3"),
        make_line("kept", invoice_ts=LAST_YEAR),
    )
    assert collect_multiset(silver.lines(home)) == collect_multiset(expected_df)


def test_first_merge_after_import_prunes_month_partitions(spark, home, capsys):
    silver.import_keyed_lines(
        home, lines(spark, make_line(), make_line(invoice_ts=LAST_YEAR))
    )
    plan = get_physical_plan(
        home.silver.lookup(silver.with_storage_columns(lines(spark, make_line()))),
        capsys,
    )
    assert re.search(r"PartitionFilters: \[[^\]]*sale_month#\d+ = 2024-07-01", plan)
    # Corrupt the other month's file so that any attempt to read it fails.
    (other_month_file,) = Path(home.silver.path).rglob(
        "sale_month=2023-05-01/*.parquet"
    )
    other_month_file.write_text("unreadable")

    silver.upsert(home, bronze(spark, event(batch_id=2)))
    assert collect_multiset(
        silver.feed(home, from_batch=2), "change_type"
    ) == collect_multiset(["update_preimage", "update_postimage"])


def test_merge_keeps_distinct_lines_with_colliding_keys(spark, home):
    colliding_events = [event("A||B", "X"), event("A", "B||X")]
    assert silver.merge_events(home, bronze(spark, *colliding_events)) == 2
    assert (
        silver.merge_events(
            home, bronze(spark, colliding_events[1] | {"country": "Spain"})
        )
        == 2
    )
    assert collect_multiset(
        silver.lines(home), "invoice_no", "country"
    ) == collect_multiset([("A||B", "France"), ("A", "Spain")])
    assert len(collect_multiset(silver.lines(home), "line_key")) == 1


def test_feed_prunes_earlier_versions_and_rejects_expired_versions(spark, home):
    for batch_id in (1, 2, 3):
        silver.upsert(home, bronze(spark, event(str(batch_id), batch_id=batch_id)))
    assert all(
        "table_version=3" in file
        for file in silver.feed(home, from_batch=3).inputFiles()
    )

    Home(spark, home.path).silver.expire(retain_hours=0)
    silver.upsert(home, bronze(spark, event("4", batch_id=4)))
    with pytest.raises(FeedExpired):
        silver.feed(home, from_batch=3)
    assert (
        collect_list(silver.feed(home), "invoice_no")
        == collect_list(silver.feed(home, from_batch=4), "invoice_no")
        == ["4"]
    )
    assert silver.lines(home).count() == 4


def test_subscriber_applies_updates_and_deletes_until_feed_expires(
    spark, home, tmp_path
):
    def make_subscriber():
        return Subscriber(
            Home(spark, str(tmp_path / "subscriber")), Home(spark, home.path)
        )

    silver.upsert(
        home, bronze(spark, event("1"), event("2", quantity="20000", customerid="9"))
    )
    make_subscriber().catch_up()
    silver.upsert(home, bronze(spark, event("1", batch_id=2, customerid="8")))
    silver.purge(home)
    for _ in range(2):
        make_subscriber().catch_up()
    assert collect_multiset(
        make_subscriber().replica.result().drop("commit_version")
    ) == collect_multiset(lines(spark, make_line(customer_id=8)))
    customer_values = collect_multiset(
        make_subscriber().rollup.result(),
        "customer_id",
        "opening_value",
        "lifetime_value",
    )
    assert customer_values == collect_multiset(
        [(7, 5.0, 0.0), (8, 0.0, 5.0), (9, 50_000.0, 0.0)]
    )

    silver.upsert(home, bronze(spark, event("3", batch_id=3)))
    home.silver.expire(retain_hours=0)
    with pytest.raises(FeedExpired):
        make_subscriber().catch_up()


def test_subscriber_applies_changes_in_commit_order_regardless_of_batch_id(
    spark, home, tmp_path
):
    subscriber = Subscriber(Home(spark, str(tmp_path / "subscriber")), home)
    subscriber.catch_up()
    excess_quantity_event = event("2", batch_id=5, quantity="20000")
    silver.upsert(home, bronze(spark, event("1", batch_id=5), excess_quantity_event))
    subscriber.catch_up()
    silver.purge(home)
    silver.upsert(
        home,
        bronze(spark, event("1", batch_id=4, customerid="8"), excess_quantity_event),
    )
    subscriber.catch_up()
    expected = collect_multiset(
        lines(spark, make_line(customer_id=8), make_line("2", quantity=20_000))
    )
    assert (
        collect_multiset(subscriber.replica.result().drop("commit_version"))
        == collect_multiset(silver.lines(home))
        == expected
    )


def test_interrupted_purge_can_be_retried(spark, home, monkeypatch):
    def fail_write(*args):
        raise OSError("stopped")

    silver.import_keyed_lines(
        home,
        lines(
            spark,
            make_line("1"),
            make_line("1", "PIN", 20_000, 0.004),
            make_line("2", quantity=-10_001),
        ),
    )
    totals.rebuild(home)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(home.silver, "write", fail_write)
        silver.purge(home)
    assert [silver.purge(home), silver.purge(home)] == [2, 0]
    totals.update(home)

    quantity_rule = "between::quantity::accuracy"
    price_rule = "min_value::unit_price::accuracy"
    purged = sorted(
        collect_list(home.purged_lines.read(), "invoice_no", "broken_rules")
    )
    assert purged == [("1", [quantity_rule, price_rule]), ("2", [quantity_rule])]
    assert (
        collect_list(silver.feed(home), "change_type") == ["delete"] * 2
        and home.silver.count() == 1
    )
    assert collect_multiset(
        totals.invoices(home), "invoice_no", "amount"
    ) == collect_multiset([("1", 5.0), ("2", 0.0)])
    assert collect_multiset(
        totals.products(home), "stock_code", "revenue", "units"
    ) == collect_multiset([("MUG", 5.0, 2), ("PIN", 0.0, 0)])


def test_merge_retries_on_top_of_concurrent_commit(
    spark, home, monkeypatch, quick_retries
):
    original_rename = files.rename

    def rename_after_concurrent_write(*args):
        monkeypatch.setattr(files, "rename", original_rename)
        silver.upsert(Home(spark, home.path), bronze(spark, event(country="Spain")))
        return original_rename(*args)

    monkeypatch.setattr(files, "rename", rename_after_concurrent_write)
    assert silver.merge_events(home, bronze(spark, event(batch_id=2))) == 1
    update_images = collect_multiset(
        silver.feed(home, from_batch=2), "change_type", "country"
    )
    assert update_images == collect_multiset(
        [("update_preimage", "Spain"), ("update_postimage", "France")]
    )


def test_feed_records_each_batch_and_survives_compaction(spark, home):
    silver.upsert_by_batch(
        home, bronze(spark, event(), event(batch_id=2, country="Spain"))
    )
    maintenance.compact(home.silver)
    silver.upsert_by_batch(home, bronze(spark, event(batch_id=3, country="Spain")))
    assert collect_list(
        silver.feed(home).orderBy("batch_id", "change_type"),
        "batch_id",
        "change_type",
        "country",
    ) == [
        (1, "insert", "France"),
        (2, "update_postimage", "Spain"),
        (2, "update_preimage", "France"),
        (3, "update_postimage", "Spain"),
        (3, "update_preimage", "Spain"),
    ]
    assert collect_list(silver.feed(home, from_batch=3), "batch_id") == [3, 3]


def test_silver_reads_bronze_incrementally(spark, home):
    ingest.append_bronze(home, bronze(spark, event("1")))
    assert silver.run(home) == silver.run(home) == 1
    ingest.append_bronze(home, bronze(spark, event("2", batch_id=2)))
    assert silver.run(home) == 2
    assert collect_list(silver.feed(home), "change_type") == ["insert", "insert"]


def test_changes_are_signed_by_change_type(spark):
    change_types = (
        "insert",
        "update_postimage",
        "update_preimage",
        "delete",
        "INSERT",
        "touch",
    )
    feed_df = make_df(
        spark,
        schemas.LINE_CHANGE,
        [
            make_change(1, change_type, make_line(quantity=-4))
            for change_type in change_types
        ],
    )
    signed_rows = collect_list(
        gold.signed_lines(feed_df),
        "sign",
        "signed_amount",
        "signed_quantity",
        "cancelled_invoice",
    )
    assert signed_rows == [(1, -10.0, -4, False)] * 2 + [(-1, 10.0, 4, False)] * 2


def test_net_changes_keep_first_preimage_and_last_postimage(spark):
    preimage = changes.UPDATE_PREIMAGE
    postimage = changes.UPDATE_POSTIMAGE
    new_key_changes = [
        ("new", 1, "insert", "a"),
        ("new", 2, preimage, "a"),
        ("new", 2, postimage, None),
    ]
    existing_key_changes = [
        ("old", 1, preimage, "x"),
        ("old", 1, postimage, "y"),
        ("old", 3, preimage, "y"),
        ("old", 3, postimage, "z"),
    ]
    feed_df = make_df(
        spark,
        "id string, step int, change_type string, value string",
        [*new_key_changes, *existing_key_changes],
    )
    net_changes = collect_multiset(
        changes.net_changes(feed_df, ["id"], ["step"]), *feed_df.columns
    )
    assert net_changes == collect_multiset(
        [
            ("new", 2, "insert", None),
            ("old", 3, preimage, "x"),
            ("old", 3, postimage, "z"),
        ]
    )


def test_reapplying_version_is_idempotent(spark, home):
    null_country_line = make_line(stock_code="TEA", invoice_ts=LAST_YEAR, country=None)
    rows = [
        make_change(1, "insert", make_line()),
        make_change(2, "insert", make_line("2")),
        make_change(3, "delete", make_line("2")),
    ]
    feed_df = make_df(
        spark, schemas.LINE_CHANGE, [*rows, make_change(3, "insert", null_country_line)]
    )
    for batch_df in (feed_df.filter("commit_version <= 2"), feed_df, feed_df):
        totals.merge_invoices(home, batch_df)
        totals.merge_products(home, batch_df)

    invoices = collect_multiset(
        totals.invoices(home), "invoice_no", "amount", "country", "last_order_date"
    )
    assert invoices == collect_multiset(
        [("1", 10.0, None, date(2023, 5, 1)), ("2", 0.0, "France", NOON.date())]
    )
    assert collect_multiset(
        totals.products(home), "stock_code", "revenue", "units"
    ) == collect_multiset([("MUG", 5.0, 2), ("TEA", 5.0, 2)])


def test_out_of_order_version_is_rejected(spark, home):
    feed_df = make_df(
        spark,
        schemas.LINE_CHANGE,
        [make_change(version, "insert", make_line()) for version in (1, 2, 3)],
    )
    for version in (1, 3, 1):
        totals.merge_invoices(home, feed_df.filter(f"commit_version = {version}"))
    with pytest.raises(totals.OutOfOrderVersionError, match="never got 2"):
        totals.merge_invoices(home, feed_df)
    assert collect_list(totals.invoices(home), "amount") == [10.0]


def test_unchanged_invoice_keeps_stored_amount(spark, home):
    stored_rows = [
        (invoice_no, None, None, None, False, NOON.date(), 1.004)
        for invoice_no in ("1", "untouched")
    ]
    totals.overwrite_invoices(home, make_df(spark, schemas.INVOICE, stored_rows))
    totals.merge_invoices(
        home,
        make_df(spark, schemas.LINE_CHANGE, [make_change(1, "insert", make_line("1"))]),
    )
    assert collect_multiset(
        totals.invoices(home), "invoice_no", "amount"
    ) == collect_multiset([("1", 6.0), ("untouched", 1.004)])


def test_incremental_update_after_rebuild_matches_full_rebuild(spark, home):
    silver.import_keyed_lines(
        home, lines(spark, make_line("1"), make_line("C2", quantity=-1))
    )
    totals.rebuild(home)
    silver.upsert(
        home,
        bronze(
            spark,
            event("1", country="Spain"),
            event("1", quantity="4", country="Spain"),
        ),
    )
    totals.update(home)
    incremental_totals = collect_multiset(totals.invoices(home)), collect_multiset(
        totals.products(home)
    )

    totals.rebuild(home)
    assert incremental_totals == (
        collect_multiset(totals.invoices(home)),
        collect_multiset(totals.products(home)),
    )
    assert incremental_totals[1] == collect_multiset([("MUG", "Mug", 12.5, 5)])


def test_compare_totals_detects_change_missing_from_feed(spark):
    feed_df = make_df(
        spark, schemas.LINE_CHANGE, [make_change(1, "insert", make_line("2"))]
    )
    comparison_df = gold.compare_totals(
        lines(spark, make_line("1")),
        feed_df,
        lines(spark, make_line("1"), make_line("2"), make_line("3", "TEA")),
    )
    assert collect_multiset(
        comparison_df.filter("NOT agrees"), "level", "item"
    ) == collect_multiset([("invoice", "3"), ("product", "TEA")])
