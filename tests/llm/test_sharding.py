import itertools
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id
from pyspark.sql.types import LongType

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_multiset, make_df, collect_list, get_physical_plan
from tillroll.llm import ordering, queries, sharding
from tillroll.sources.datasets import load


def assert_balanced_and_contiguous(sharded_df, n_shards: int) -> None:
    assignments = collect_list(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    names = [f"x{i}" for i in range(dimensions)]
    cells = itertools.product(range(1 << bits), repeat=dimensions)
    grid_df = make_df(spark, ", ".join(f"{name} int" for name in names), cells)
    traversal = sorted(
        collect_list(
            grid_df.select(
                sharding.hilbert_index([col(name) for name in names], bits), *names
            )
        )
    )
    assert [index for index, *_ in traversal] == list(range(1 << bits * dimensions))
    for (_, *cell), (_, *next_cell) in itertools.pairwise(traversal):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell, strict=True)) == 1


def test_running_totals_match_local_prefix_sum(spark):
    rng = random.Random(1)
    keys = [rng.choice((None, "hot", "hot", str(rng.random()))) for _ in range(400)]
    rows = [(key, i, rng.randint(1, 9)) for i, key in enumerate(keys)]
    df = make_df(spark, "key string, number int, weight int", rows)
    key = col("key")
    weight = col("weight")
    ranges = ordering.compute_balanced_ranges(df, key, weight, 16)
    totals_df = ordering.with_preceding_weight(
        df, "before", ranges, [key, col("number")], weight
    )
    rows.sort(key=lambda row: (row[0] or "", row[1]))
    expected = zip(
        [row[1] for row in rows],
        itertools.accumulate((row[2] for row in rows), initial=0),
        strict=False,
    )
    assert 3 < len(ranges.before) <= 16 and collect_multiset(
        totals_df, "number", "before"
    ) == collect_multiset(expected)


def test_range_lookup_scales_to_many_ranges(spark):
    n_ranges = 500_000
    ranges = ordering.KeyRanges(
        LongType(), list(range(10, 10 * n_ranges, 10)), list(range(n_ranges)), n_ranges
    )
    keys_df = make_df(
        spark, "key long", [(None,), (-5,), (10,), (1_234_567,), (2**62,)]
    )
    assert collect_list(
        keys_df.select(ranges.number_of(col("key")).alias("range")), "range"
    ) == [0, 0, 1, 123_456, n_ranges - 1]


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "format_string('%02d', id div 64) AS y"
    )
    written_df = sharding.write(grid_df, str(tmp_path / "shards"), ["x", "y"], 16)
    bounds_df = sharding.compute_shard_bounds(written_df, ["x", "y"])
    assert bounds_df.filter("exp(20) BETWEEN x.low AND x.high").count() == 4
    assert bounds_df.filter("'40' BETWEEN y.low AND y.high").count() == 4
    hilbert_indices = collect_list(written_df.orderBy("shard", "slot"), "curve")
    assert hilbert_indices == sorted(hilbert_indices) and collect_multiset(
        written_df, *grid_df.columns
    ) == collect_multiset(grid_df)


def test_skewed_cell_is_split_across_tasks_and_layout_is_independent_of_partitioning(
    spark, setting, capsys
):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, string(id), 'hot') AS source"
    )
    sharded_df = sharding.assign_shards(df, ["source"], 7)
    plan = get_physical_plan(sharded_df, capsys)
    assert (
        plan.count("Exchange") == 1
        and "Python" not in plan
        and "SinglePartition" not in plan
    )
    assert max(collect_multiset(sharded_df.select(spark_partition_id())).values()) < 400
    expected = collect_multiset(sharded_df)
    setting("spark.sql.shuffle.partitions", "3")
    assert (
        collect_multiset(sharding.assign_shards(df.repartition(5), ["source"], 7))
        == expected
    )


def test_large_rows_are_spread_across_tasks_without_changing_layout(spark):
    size_expr = "CASE id % 20 WHEN 0 THEN 100000 WHEN 1 THEN NULL WHEN 2 THEN -9999 ELSE 100 END AS n_chars"
    df = spark.range(2000).selectExpr("id AS doc_id", size_expr)
    sharded_df = sharding.assign_shards(df, ["n_chars"], 7, size="n_chars")
    assert (
        max(
            collect_multiset(
                sharded_df.filter("n_chars > 100").select(spark_partition_id())
            ).values()
        )
        < 20
    )
    assert collect_multiset(sharded_df) == collect_multiset(
        sharding.assign_shards(df, ["n_chars"], 7)
    )


@pytest.mark.parametrize("shards", [4, 24])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "shard slot curve key weight"
    )
    df = df.withColumns(
        {"doc_id": nullif("doc_id", lit(3)), "nothing": lit(None).cast("date")}
    )
    sharded_df = sharding.assign_shards(
        df.union(df), ["nothing", "key", "doc_id"], shards
    )
    assert sharded_df.columns == df.columns and sharded_df.count() == 2 * len(
        EDGE_CASE_TEXTS
    )
    assert_balanced_and_contiguous(sharded_df, shards)


def test_writes_all_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.001")
    contents = [
        (row.doc_id, (row.text or "").encode())
        for row in load(spark, data_dir, "documents").collect()
    ]
    sharded_df = queries.shard_assignments(spark, data_dir)
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert collect_multiset(
        sharded_df, "doc_id", "size", "text_crc32"
    ) == collect_multiset(expected)
    assert_balanced_and_contiguous(sharded_df, queries.SHARDS)
