"""Toxicity classifier tests. All insults and threats below are synthetic test data."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df
from tillroll.llm import queries, toxicity
from tillroll.llm.abuse_grammar import Grammar
from tillroll.llm.transducers import Transducer
from tillroll.sources.datasets import load

LABELS_SCHEMA = "doc_id long, toxic int"


def test_transducer_composition_matches_sequential_runs():
    swap = Transducer(
        0,
        lambda parity, symbol: (
            1 - parity,
            "ab"[(symbol == "b") ^ parity],
            2.0 + parity,
        ),
        "ab",
    )
    count = Transducer(
        0,
        lambda state, symbol: (
            (state + (symbol == "a")) % 3,
            "ab"[state == 2],
            5.0 + state,
        ),
        "ab",
    )
    for symbols in itertools.product("ab", repeat=6):
        intermediate, first_weights = zip(*swap.run(symbols), strict=True)
        sequential = zip(count.run(intermediate), first_weights, strict=True)
        assert list(swap.then(count).run(symbols)) == [
            (output, a * b) for (output, a), b in sequential
        ]


@pytest.mark.parametrize(
    ("text", "predicted"),
    [
        ("You are a complete idiot.", 1),
        ("No, you’re such a MORON", 1),
        ("What a pathetic loser", 1),
        ("I am going to kill you!", 1),
        ("Kill yourself", 1),
        ("I hope you die", 1),
        ("She said hello. You idiot.", 1),
        ("I told you that you are an idiot", 1),
        ("I said I will kill you", 1),
        ("I will find you and kill you", 1),
        ("I'm gonna hurt you", 1),
        ("If you don't pay I'll kill you", 1),
        ("Shut up and go kill yourself", 1),
        ("No doubt you are an idiot", 1),
        ("You are not only stupid but lazy", 1),
        ("No you idiot", 1),
        ("you are an ｉｄｉｏｔ", 1),
        ("you are an id\u200biot", 1),
        ("You are not an idiot.", 0),
        ("You are no idiot.", 0),
        ("I never said you are an idiot.", 0),
        ("I was called an idiot.", 0),
        ("I don't think I would hurt you.", 0),
        ("Nobody will hurt you.", 0),
        ("Smoking will kill you.", 0),
        ("Tar will block your lungs and kill you.", 0),
        ("I think this workout is going to kill you.", 0),
        ("It would hurt you to know.", 0),
        ("I would never hurt you.", 0),
        ("The witness said you are an idiot.", 0),
        ('The note read "I will kill you" in red ink', 0),
        ("The frost will kill the tomatoes.", 0),
        ("Smoking can kill you.", 0),
        ("Plants die without water, as you know.", 0),
        ("Idiotypes are studied in immunology.", 0),
    ],
)
def test_classifies_by_clause_rather_than_keyword(text, predicted):
    assert toxicity.ToxicityModel().judge(text.encode())[1] == predicted


def test_long_text_is_flagged_for_trailing_threat_but_not_isolated_keyword():
    model = toxicity.ToxicityModel()
    long_text = generate_text(20_000, 1)
    assert model.judge(f"{long_text}. What a stupid bug.".encode())[1] == 0
    assert model.judge(f"{long_text}. I will hurt you.".encode())[1] == 1
    assert Grammar().matched_clauses("Éh. I will hurt you! Bye") == [
        (3, 19, "threat", 4.0)
    ]


def test_edge_case_rows_are_scored_and_retained(spark):
    df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "you idiot"]),
        "score predicted clauses toxic",
    )
    df, model = df.union(df), toxicity.ToxicityModel()
    assert collect_multiset(
        toxicity.score(df, model).filter("predicted = 0"), "score"
    ) == {0.0: 2 * len(EDGE_CASE_TEXTS)}
    assert collect_multiset(toxicity.without_toxic(df, model)) == collect_multiset(
        df.filter(col("doc_id") < len(EDGE_CASE_TEXTS))
    )


def test_fit_learns_new_stem_but_not_words_from_duplicated_text(spark):
    rng = random.Random(1)

    def append_toxic_words(text: str) -> str:
        return " ".join([text, *("grx" + rng.choice(SYLLABLES) for _ in range(3))])

    duplicated_text = generate_text(60, 0)
    texts = [append_toxic_words(generate_text(60, seed)) for seed in range(1, 40)] + [
        append_toxic_words(duplicated_text) + " moron" for _ in range(10)
    ]
    texts += [generate_text(60, seed) for seed in range(100, 300)]
    labels = [(doc_id, int("grx" in text)) for doc_id, text in enumerate(texts)] + [
        (None, 1),
        (0, None),
        (1, 0),
    ]
    model = toxicity.fit(documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels))
    assert model.judge(f"{generate_text(60, 777)} grxunseen grxother".encode())[1] == 1
    assert not any(
        model.judge(text.encode())[1]
        for text in [
            duplicated_text,
            *(generate_text(60, seed) for seed in range(500, 600)),
        ]
    )


def test_fit_learns_only_toxic_stem_despite_long_near_duplicates(spark):
    rng = random.Random(2)
    duplicated_text = " ".join(
        "".join(rng.choices("bcdfhjklmnpqstvwz", k=10)) for _ in range(1500)
    )
    toxic_texts = [
        f"{duplicated_text} {generate_text(3, seed)} moron" for seed in range(300)
    ]
    toxic_texts += [
        " ".join(
            [
                generate_text(60, seed),
                *("grx" + suffix for suffix in rng.sample(SYLLABLES, 3)),
            ]
        )
        for seed in range(40)
    ]
    texts = toxic_texts + [generate_text(60, seed) for seed in range(1000, 1200)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = toxicity.fit(documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels))
    assert model.grammar.lexicon.keys() - Grammar().lexicon.keys() == {"grx"}
    assert [
        model.judge(text.encode())[1]
        for text in (f"{generate_text(60, 777)} grxunseen grxother", duplicated_text)
    ] == [1, 0]


def test_fit_learns_more_stems_than_block_size(spark):
    rng = random.Random(3)
    stems = ["grx", "hjq", "ykk"]
    endings = [
        " ".join(stem + suffix for suffix in rng.sample(SYLLABLES, 3))
        for stem in stems * 15
    ] + [""] * 200
    docs_df = documents(
        spark,
        [f"{generate_text(60, seed)} {ending}" for seed, ending in enumerate(endings)],
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(bool(ending))) for doc_id, ending in enumerate(endings)],
    )
    assert toxicity.fit(
        docs_df, labels_df, 4000, 1
    ).grammar.lexicon.keys() - Grammar().lexicon.keys() == set(stems)


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (4, 0)]])
def test_fit_falls_back_to_default_grammar_with_too_few_labels(spark, labels):
    model = toxicity.fit(
        documents(spark, EDGE_CASE_TEXTS[:5]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert [model.judge(text)[1] for text in (b"you idiot", b"a")] == [1, 0]


def test_holdout_recall_and_false_positive_rate(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = collect_multiset(scored_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1]
        >= 0.93 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_holdout_labels_do_not_leak_into_training(spark, samples):
    docs_df, labels_df = (
        load(spark, str(samples / "sf0.001"), name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    baseline_model, flipped_model = (
        queries.fit_toxicity_model(docs_df, df) for df in (labels_df, flipped_df)
    )
    assert (baseline_model.curve, baseline_model.grammar.lexicon) == (
        flipped_model.curve,
        flipped_model.grammar.lexicon,
    )
