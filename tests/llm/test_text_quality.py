import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_list
from tillroll.llm import quality, queries
from tillroll.sources.datasets import load

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def neutral(spark) -> quality.QualityModel:
    return quality.fit(documents(spark, EDGE_CASE_TEXTS), documents(spark, []))


def test_counts_match_hand_computed_values(spark, neutral):
    filler = " ".join(map(str, range(10, 50)))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "é#\u00a0b <c>\n\n \n \nx\nx\nx \nx": (6, 11, 3, 2, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        f"a b c d e {filler} a b c d e": (50, 90, 0, 0, 10, False),
        f"a b c d e {filler[3:]} a b c d e": (49, 88, 0, 0, 10, True),
        "a b c d e A b c d e": (10, 10, 0, 0, 0, False),
    }
    assert collect_list(
        quality.assess_quality(documents(spark, cases), neutral), *COUNT_COLUMNS
    ) == list(cases.values())


def test_only_heuristic_rules_apply_without_trusted_rows(spark, neutral):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "kept n_words log_ratio"
    )
    df = df.union(df)
    assert set(collect_list(quality.assess_quality(df, neutral), "log_ratio")) == {0.0}
    assert collect_multiset(
        quality.remove_low_quality(df, neutral)
    ) == collect_multiset(df.filter(f"doc_id = {len(EDGE_CASE_TEXTS) - 1}"))


def test_score_is_mean_log_ratio_fitted_on_all_rows(spark):
    # The noisy texts are deliberately corrupted for the test.
    clean_texts = [generate_text(200, seed) for seed in range(60)]
    noisy_texts = [
        generate_text(200, -seed).replace(" ", " ### ") for seed in range(1, 12)
    ]
    raw_df = documents(spark, clean_texts + noisy_texts).repartition(5)
    n_buckets = 256
    model = quality.fit(raw_df, raw_df.filter("doc_id < 30"), n_buckets)

    buckets_by_doc = [
        quality.ngram_buckets(text.encode(), n_buckets).tolist()
        for text in clean_texts + noisy_texts
    ]
    raw_counts = Counter(sum(buckets_by_doc, []))
    trusted_counts = Counter(sum(buckets_by_doc[:30], []))
    confidence = trusted_counts.total() / (trusted_counts.total() + n_buckets / 4)
    scale = (
        confidence
        * (raw_counts.total() + n_buckets)
        / (trusted_counts.total() + n_buckets)
    )
    ratios = {
        bucket: scale * (trusted_counts[bucket] + 1) / (n + 1) + 1 - confidence
        for bucket, n in raw_counts.items()
    }
    scored_df = quality.assess_quality(raw_df, model).orderBy("doc_id")
    expected = [
        sum(math.log(ratios[bucket]) for bucket in buckets) / len(buckets)
        for buckets in buckets_by_doc
    ]
    assert collect_list(scored_df, "log_ratio") == pytest.approx(expected)
    assert collect_list(scored_df, "kept") == [True] * len(clean_texts) + [False] * len(
        noisy_texts
    )


def test_held_out_predictions_match_labels(spark, samples):
    docs_df, labels_df = (
        load(spark, str(samples / "sf0.01"), name) for name in ("documents", "labels")
    )
    scored_df = quality.assess_quality(
        docs_df, queries.fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    confusion = collect_multiset(
        scored_df.filter("NOT base_failed").join(
            labels_df.filter("doc_id % 2 = 1"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] < 0.15 * confusion[0, False]
    )
