"""Tests that merges and reads shuffle only changed rows, not the whole table. All sales data is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, month, shiftright, udf

from tests.support import collect_multiset, bronze, event, make_df, get_physical_plan
from tillroll import schemas
from tillroll.jobs import maintenance, quality_checks, silver, star_schema
from tillroll.jobs.home import Home
from tillroll.operators import cleaning, matching
from tillroll.runtime import materialize
from tillroll.sources import keyed_tables
from tillroll.sources.keyed_tables import UpsertTable
from tillroll.sources.tables import SourceOffset
from tillroll.streaming import from_events, replay, triggers
from tillroll.streaming.from_changes import Subscriber
from tillroll.streaming.medallion import Medallion

NUM_ROWS = 20_000
# Each line key alone is 64 incompressible bytes, so any shuffle of all lines exceeds this bound.
KEY_BYTES_LOWER_BOUND = 40 * NUM_ROWS


def events(spark, start: int, end: int, **overrides) -> DataFrame:
    """Generate one bronze event with a distinct invoice number for each ID in [start, end)."""
    columns = {
        name: lit(value)
        for name, value in event(source_file="a.json", **overrides).items()
    }
    columns |= {"invoiceno": expr("sha2(string(id), 256)"), "line_no": col("id")}
    fields = (column.split() for column in schemas.BRONZE.split(","))
    return spark.range(start, end, numPartitions=2).select(
        *(columns[n].cast(dtype).alias(n) for n, dtype in fields)
    )


def make_corrections(spark) -> DataFrame:
    """Build a batch that updates the country of ten existing lines to Spain and inserts ten new lines for Spain."""
    return events(spark, NUM_ROWS - 10, NUM_ROWS + 10, batch_id=2, country="Spain")


def stored_lines(spark) -> DataFrame:
    return materialize(cleaning.sales_lines(events(spark, 0, NUM_ROWS)), "test")


def force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()


def assert_corrected(lines: DataFrame) -> None:
    assert collect_multiset(lines.groupBy("country").count()) == collect_multiset(
        [("France", NUM_ROWS - 10), ("Spain", 20)]
    )


def test_upsert_and_subscriber_do_not_shuffle_unchanged_lines(
    spark, home, tmp_path, shuffled
):
    subscriber = Subscriber(Home(spark, str(tmp_path / "copy")), home)
    silver.upsert(home, events(spark, 0, 10))
    subscriber.catch_up()
    silver.upsert(home, events(spark, 10, NUM_ROWS))
    assert (
        shuffled(lambda: silver.upsert(home, make_corrections(spark)))
        < KEY_BYTES_LOWER_BOUND
    )
    assert shuffled(subscriber.catch_up) < KEY_BYTES_LOWER_BOUND
    assert (
        shuffled(lambda: force_evaluation(subscriber.replica.result()))
        < KEY_BYTES_LOWER_BOUND
    )
    assert_corrected(subscriber.replica.result())


def _colliding_hashes(key_hash):
    return key_hash.bitwiseAND(7), shiftright(key_hash, 61).cast("int")


@pytest.mark.parametrize(
    ("name", "value"), [("MAX_BROADCAST_HASHES", 0), ("_halves", _colliding_hashes)]
)
def test_upsert_is_correct_above_broadcast_limit_or_with_hash_collisions(
    spark, home, tmp_path, monkeypatch, name, value
):
    monkeypatch.setattr(matching, name, value)
    subscriber = Subscriber(Home(spark, str(tmp_path / "copy")), home)
    silver.import_keyed_lines(home, stored_lines(spark))
    subscriber.catch_up()
    silver.upsert(home, make_corrections(spark))
    subscriber.catch_up()
    assert collect_multiset(silver.feed(home), "change_type") == {
        "insert": 10,
        "update_preimage": 10,
        "update_postimage": 10,
    }
    assert_corrected(silver.lines(home))
    assert_corrected(subscriber.replica.result())


def test_reading_silver_shuffles_only_updated_lines(spark, home, shuffled):
    silver.upsert(home, events(spark, 0, NUM_ROWS))
    silver.upsert(home, make_corrections(spark))
    assert (
        shuffled(lambda: force_evaluation(silver.lines(home))) < KEY_BYTES_LOWER_BOUND
    )
    assert_corrected(silver.lines(home))


def test_batch_replay_does_not_shuffle_rows(spark, tmp_path, shuffled):
    events(spark, 0, 10).union(events(spark, 0, NUM_ROWS, batch_id=2)).write.parquet(
        f"{tmp_path}/landed_events.parquet"
    )
    assert (
        shuffled(
            lambda: list(replay.replay_batches(spark, str(tmp_path), "landed_events"))
        )
        < NUM_ROWS
    )


def test_repeated_upsert_by_batch_does_not_shuffle_unchanged_lines(
    spark, home, shuffled
):
    silver.upsert_by_batch(home, events(spark, 0, NUM_ROWS), SourceOffset("bronze", 1))

    def run_upsert() -> None:
        silver.upsert_by_batch(
            Home(spark, home.path), make_corrections(spark), SourceOffset("bronze", 2)
        )

    assert shuffled(run_upsert) + shuffled(run_upsert) < KEY_BYTES_LOWER_BOUND
    assert_corrected(silver.lines(home))


def test_silver_import_and_fact_write_avoid_full_shuffle(spark, home, shuffled):
    lines = stored_lines(spark)
    assert shuffled(lambda: silver.import_keyed_lines(home, lines)) < NUM_ROWS
    silver.upsert(home, make_corrections(spark))
    assert (
        shuffled(lambda: star_schema.write_fact(home, silver.lines(home)))
        < KEY_BYTES_LOWER_BOUND
    )
    assert_corrected(star_schema.read(home, "fact_sales"))


def test_batch_scoring_shuffles_only_duplicate_keys(spark, home, shuffled):
    lines = stored_lines(spark)
    batch_df = materialize(lines.union(lines.limit(3)), "test")
    assert (
        shuffled(
            lambda: quality_checks.score_batches(home, batch_df, rows_are_cached=True)
        )
        < KEY_BYTES_LOWER_BOUND
    )
    assert collect_multiset(
        home.quality_runs.read().filter("check_name = 'unique'"), "total", "rows_failed"
    ) == collect_multiset([(NUM_ROWS + 3, 6)])


def test_backlog_merge_shuffles_only_duplicate_lines(spark, home, shuffled):
    silver.upsert(home, events(spark, 0, 10))
    backlog = events(spark, 0, NUM_ROWS).union(make_corrections(spark))
    assert shuffled(lambda: silver.merge_events(home, backlog)) < KEY_BYTES_LOWER_BOUND
    assert_corrected(silver.lines(home))


def test_multi_batch_change_feed_avoids_full_shuffle(spark, home, shuffled):
    backlog = events(spark, 0, NUM_ROWS).union(make_corrections(spark))
    assert (
        shuffled(lambda: silver.upsert_by_batch(home, backlog)) < KEY_BYTES_LOWER_BOUND
    )
    assert collect_multiset(
        silver.feed(home).groupBy("batch_id", "change_type", "country").count()
    ) == collect_multiset(
        [
            (1, "insert", "France", NUM_ROWS),
            (2, "insert", "Spain", 10),
            (2, "update_preimage", "France", 10),
            (2, "update_postimage", "Spain", 10),
        ]
    )


def test_replay_stages_all_batches_upfront_and_streams_them_one_at_a_time(
    spark, tmp_path
):
    first, second, third = (
        events(spark, 0, 5, batch_id=batch_id) for batch_id in (1, 2, 3)
    )
    first.union(second).union(third).write.parquet(f"{tmp_path}/landed_events.parquet")
    streams = replay.replay_batches(spark, str(tmp_path), "landed_events")
    received = []
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    for batch_index in range(3):
        last_job_id = max(get_job_ids())
        stream = next(streams)
        assert batch_index == 0 or max(get_job_ids()) == last_job_id
        triggers.drain(
            stream,
            lambda batch, _: received.append(collect_multiset(batch, "batch_id")),
            f"{tmp_path}/checkpoint",
        )
    streams.close()
    assert received == [{1: 5}, {2: 5}, {3: 5}]


def test_product_totals_small_batch_does_not_shuffle_ledger(spark, home, shuffled):
    job = from_events.ProductTotals(home)
    job.process(events(spark, 0, NUM_ROWS), SourceOffset("stream", 0))
    assert (
        shuffled(
            lambda: job.process(make_corrections(spark), SourceOffset("stream", 1))
        )
        < 4 * NUM_ROWS
    )
    assert collect_multiset(job.result(), "revenue", "units") == collect_multiset(
        [(5.0 * (NUM_ROWS + 10), 2 * (NUM_ROWS + 10))]
    )


def test_country_rollup_small_batch_does_not_shuffle_ledger(spark, home, shuffled):
    def to_single_invoice(df: DataFrame) -> DataFrame:
        return df.withColumn("stockcode", col("invoiceno")).withColumn(
            "invoiceno", lit("1")
        )

    job = from_events.CountryRollup(home)
    job.process(
        to_single_invoice(events(spark, 0, NUM_ROWS)), SourceOffset("stream", 0)
    )
    assert (
        shuffled(
            lambda: job.process(
                to_single_invoice(make_corrections(spark)), SourceOffset("stream", 1)
            )
        )
        < KEY_BYTES_LOWER_BOUND
    )
    assert collect_multiset(
        job.result(), "country", "lines", "orders"
    ) == collect_multiset([("France", NUM_ROWS - 10, 1), ("Spain", 20, 1)])


def test_country_rollup_small_batch_does_not_shuffle_stored_invoices(
    spark, home, ever_shuffled
):
    job = from_events.CountryRollup(home)
    job.process(events(spark, 0, NUM_ROWS), SourceOffset("stream", 0))
    assert (
        ever_shuffled(
            lambda: job.process(make_corrections(spark), SourceOffset("stream", 1))
        )
        < 4 * NUM_ROWS
    )
    assert collect_multiset(
        job.result(), "country", "lines", "orders"
    ) == collect_multiset([("France", NUM_ROWS - 10, NUM_ROWS - 10), ("Spain", 20, 20)])


def test_country_rollup_large_batch_shuffles_only_duplicate_lines(
    spark, home, ever_shuffled
):
    backlog = events(spark, 0, NUM_ROWS).union(make_corrections(spark))
    single_invoice_df = backlog.withColumns(
        {"stockcode": col("invoiceno"), "invoiceno": lit("1")}
    )
    job = from_events.CountryRollup(home)
    assert (
        ever_shuffled(lambda: job.process(single_invoice_df, SourceOffset("stream", 0)))
        < KEY_BYTES_LOWER_BOUND
    )
    assert collect_multiset(
        job.result(), "country", "lines", "orders"
    ) == collect_multiset([("France", NUM_ROWS - 10, 1), ("Spain", 20, 1)])


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("MAX_BROADCAST_HASHES", 0),
        ("MAX_BROADCAST_HASHES", 3),
        ("_halves", _colliding_hashes),
    ],
)
def test_lookup_handles_null_duplicate_and_colliding_keys(
    spark, home, monkeypatch, name, value
):
    monkeypatch.setattr(matching, name, value)
    rollup = home.rollup("sums", "id bigint, value bigint", ["id"], counts=["value"])
    rollup.append(
        spark.range(1000).selectExpr("nullif(id % 500, 0) AS id", "1L AS value")
    )
    lookup_keys = spark.sql("SELECT explode(array(7, 7, NULL, 900)) AS id")
    assert collect_multiset(rollup.lookup(lookup_keys)) == collect_multiset(
        [(7, 2), (None, 2)]
    )


def test_merge_reads_each_stored_line_once(spark, home, monkeypatch):
    silver.upsert(home, events(spark, 0, NUM_ROWS))
    original_stored = home.silver.stored
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(description):
        rows_read.add(1)
        return True

    with monkeypatch.context() as patch:
        patch.setattr(
            home.silver,
            "stored",
            lambda commit: original_stored(commit).filter(count_read("description")),
        )
        silver.upsert_by_batch(home, make_corrections(spark))
    assert rows_read.value == NUM_ROWS
    assert_corrected(silver.lines(home))


@pytest.mark.parametrize("most_hashes", [0, matching.MAX_BROADCAST_HASHES])
def test_merge_handles_deleted_rows_duplicates_and_nulls(
    spark, home, monkeypatch, most_hashes
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_HASHES", most_hashes)
    silver.upsert(
        home, bronze(spark, event("1", country=None), event("2", quantity="20000"))
    )
    assert silver.purge(home) == 1
    updated = event("1", batch_id=2, country="Spain")
    reinserted = event("2", batch_id=2, quantity="20000")
    last_batch = event("1", batch_id=3, country=None), event(None, batch_id=3)
    silver.upsert_by_batch(
        home, bronze(spark, updated, updated, reinserted, *last_batch)
    )
    assert collect_multiset(
        silver.feed(home, 2), "batch_id", "change_type", "invoice_no", "country"
    ) == collect_multiset(
        [
            (2, "insert", "2", "France"),
            (2, "update_preimage", "1", None),
            (2, "update_postimage", "1", "Spain"),
            (3, "update_preimage", "1", "Spain"),
            (3, "update_postimage", "1", None),
        ]
    )


def spy_on(monkeypatch, cls: type, method_name: str) -> list[tuple]:
    """Patch a method and return a list that records the positional arguments of each subsequent call."""
    calls, original = [], getattr(cls, method_name)

    def record_call(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(cls, method_name, record_call)
    return calls


def test_micro_batch_and_compaction_do_not_read_back_staged_files(
    spark, home, monkeypatch
):
    read_calls = spy_on(monkeypatch, type(spark.read), "parquet")
    Medallion(home).process(
        bronze(spark, event(), event(batch_id=2), event(None, batch_id=3)),
        SourceOffset("stream", 0),
    )
    maintenance.compact(home.silver)
    assert read_calls and not [
        path for _, *paths in read_calls for path in paths if "/_draft-" in path
    ]
    assert (home.silver.latest().last_batch, home.quality_runs.latest().last_batch) == (
        2,
        3,
    )


def test_merge_counts_source_rows_and_matches_once_each(spark, home, monkeypatch):
    df = bronze(spark, event())
    silver.upsert(home, df)
    count_calls, collect_calls = (
        spy_on(monkeypatch, type(df), action) for action in ("count", "collect")
    )
    silver.upsert(home, df)
    assert len(count_calls) + len(collect_calls) == 2


def test_null_late_and_empty_batches_preserve_order_and_max_batch_id(spark, tmp_path):
    schema = "id int, value string, batch_id bigint, shop string"
    table = UpsertTable(
        spark,
        f"{tmp_path}/table",
        schema,
        ["id"],
        "batch_id",
        ["shop"],
        counts_batches=True,
    )
    writes = [
        ([], None),
        ([(1, "old", None, None), (1, "new", 5, None)], 5),
        ([(2, "late", 3, "a")], 5),
        ([], 5),
    ]
    for rows, max_batch_id in writes:
        table.upsert_in_steps(make_df(spark, schema, rows))
        assert table.latest().last_batch == max_batch_id
    assert collect_multiset(table.stored(), "change_type", "value") == collect_multiset(
        [
            ("insert", "old"),
            ("update_preimage", "old"),
            ("update_postimage", "new"),
            ("insert", "late"),
        ]
    )


def test_large_merge_skips_sort_for_inserts_into_largest_partitions(
    spark, home, monkeypatch, capsys
):
    silver.upsert(home, events(spark, 0, 10))
    july = events(spark, 0, 101_000)
    august = events(spark, 0, 100_000, invoicedate="2024-08-01 12:00:00")
    late_events = events(spark, 0, 5, invoicedate="2023-01-01 12:00:00")
    write_calls = spy_on(monkeypatch, type(late_events.write), "partitionBy")
    silver.upsert(home, july.union(august).union(late_events), backlog=True)

    # The writer requires rows sorted by the partition columns; the optimizer removes the sort when it is redundant.
    sorted_dfs = [
        writer._df.sortWithinPartitions(*columns) for writer, *columns in write_calls
    ]
    sort_free_dfs = [
        df
        for df in sorted_dfs
        if "Sort [sale_month" not in get_physical_plan(df, capsys)
    ]
    assert sorted(df.count() for df in sort_free_dfs) == [100_000, 100_990]
    monthly_counts = home.silver.read().groupBy(month("sale_month")).count()
    assert collect_multiset(monthly_counts) == collect_multiset(
        [(7, 101_000), (8, 100_000), (1, 5)]
    )


def test_multi_write_merge_is_atomic_and_preserves_special_partition_values(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "_MAX_SORTED_ROWS", 0)
    schema = "id int, batch_id bigint, shop string"
    table = UpsertTable(
        spark,
        f"{tmp_path}/table",
        schema,
        ["id"],
        "batch_id",
        ["shop"],
        counts_batches=True,
    )
    table.upsert(make_df(spark, schema, [(1, 1, "a/b")]))
    updates_df = make_df(
        spark,
        schema,
        [
            (1, 2, "a/b"),
            (2, 2, "a/b"),
            (3, 2, None),
            (4, 2, "c"),
            (4, 3, "c"),
            (5, 4, "d"),
        ],
    )
    with pytest.raises(Exception, match="disk full"):
        failing_df = table.read().withColumn(
            "id", expr("int(raise_error('disk full'))")
        )
        table.write(table.read(), table.latest(), apart=[failing_df])
    assert collect_multiset(table.read(), "id") == {1: 1}

    table.upsert_in_steps(updates_df)
    assert (table.latest().number, table.latest().last_batch) == (2, 4)
    assert collect_multiset(table.read(), "id", "batch_id", "shop") == collect_multiset(
        [(1, 2, "a/b"), (2, 2, "a/b"), (3, 2, None), (4, 3, "c"), (5, 4, "d")]
    )
