import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_list
from tillroll.llm import columns, decontamination, steps

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    text: str | None, items: list[str | None], window: int
) -> tuple:
    def tokenize(value):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    doc_words = tokenize(text)
    hits = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(tokenize, items)):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(doc_words) - size + 1):
            if tuple(doc_words[start : start + size]) in ngrams:
                hits.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(doc_words),
        len(hits),
        sorted(item_ids),
        bool(hits) and 20 * len(hits) >= len(doc_words),
    )


@pytest.mark.parametrize(("window", "max_broadcast"), [(13, 1_000_000), (8, 0)])
def test_ngram_overlap_matches_brute_force(spark, monkeypatch, window, max_broadcast):
    monkeypatch.setattr(steps, "MAX_BROADCAST_NUMBERS", max_broadcast)
    rng = random.Random(window)
    items = [
        generate_text(size, 1000 + size)
        for size in (1, 2, 3, 5, 7, 8, 11, 12, 13, 14, 20, 40, 60)
    ]
    items += [None, "", "--", "la " * 15, items[-1], " ".join(rng.choices("xy", k=30))]
    texts = [
        *EDGE_CASE_TEXTS,
        "LA, " * 500,
        *items,
        *(" ".join(rng.choices("xy", k=300)) for _ in range(10)),
    ]
    for seed in range(150):
        item_words = rng.choice(items[:13]).split()
        start = rng.choice((0, rng.randrange(len(item_words))))
        excerpt = rng.choice((" ", ", ", "\n")).join(
            item_words[start : start + rng.randint(6, 20)]
        )
        texts.append(
            f"{generate_text(rng.randint(0, 9), seed)} {excerpt.capitalize()}. {generate_text(rng.randint(0, 300), -seed)}"
        )
    result_df = decontamination.detect_contamination(
        documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
        window,
    )
    expected = [brute_force_contamination(text, items, window) for text in texts]
    assert (
        collect_list(
            result_df.orderBy("doc_id"), "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_flags_five_percent_overlap_and_reports_spans(spark):
    item = generate_text(13, 1)
    texts = [
        f"{generate_text(247, 2)} {item}",
        f"{generate_text(248, 3)} {item}",
        f"{item} and {item}",
        item.rsplit(" ", 1)[0],
    ]
    df = with_conflicting_columns(
        documents(spark, texts), "words n_words marks passage first item_id"
    )
    df = df.union(df)
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(7, item), (7, item), (None, item)]
    )
    result_df = decontamination.detect_contamination(df, benchmark_df).orderBy("doc_id")
    assert collect_list(result_df, "item_ids", "spans", "contaminated")[::2] == [
        ([7], [(247, 259)], True),
        ([7], [(248, 260)], False),
        ([7], [(0, 12), (14, 26)], True),
        ([], [], False),
    ]
    assert collect_multiset(
        decontamination.remove_contaminated(df, benchmark_df)
    ) == collect_multiset(df.filter("doc_id IN (1, 3)"))


def test_empty_benchmark_yields_no_matches(spark):
    result_df = decontamination.detect_contamination(
        documents(spark, ["one two"]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_list(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(spark):
    clean_rows = [(None, "three"), (None, None), (1, "three")]
    df = make_df(
        spark,
        "doc_id long, text string",
        [*clean_rows, (None, "one two"), (1, "One, two, three")],
    )
    df = with_conflicting_columns(df, "document version")
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "one two")])
    actual = collect_multiset(
        decontamination.detect_contamination(df, benchmark_df),
        "doc_id",
        "n_words",
        "n_hit",
    )
    assert actual == collect_multiset(
        [(None, 1, 0), (None, 0, 0), (1, 1, 0), (None, 2, 2), (1, 3, 2)]
    )
    assert collect_multiset(
        decontamination.remove_contaminated(df, benchmark_df), "doc_id", "text"
    ) == collect_multiset(clean_rows)


def test_word_pattern_avoids_slow_character_ranges_and_preserves_boundaries(spark):
    assert "-" not in columns.WORD_PATTERN
    texts = [
        f"a{chr(code_point)}b" for code_point in (*range(300), 0x2028, 0xFFFD, 0x1F600)
    ]
    words_df = (
        documents(spark, texts).orderBy("doc_id").select(columns.words(col("text")))
    )
    range_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert collect_list(words_df) == [
        range_pattern.findall(text.encode().lower().decode()) for text in texts
    ]
