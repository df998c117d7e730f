"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar (see ``abuse_grammar``).

Labelled documents are used to learn the offensive words and stems of the corpus's languages, and to calibrate how much
evidence a text of a given length needs. Scoring reads only the text and requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm import jaccard
from tillroll.llm.abuse_grammar import (
    STEM_LENGTHS,
    WORD_PATTERN,
    WORD_CLASSES,
    WORD_END,
    Grammar,
    get_candidate_entries,
    normalise_text,
)
from tillroll.llm.columns import temp_column_name, encode_utf8, with_struct_fields
from tillroll.llm.steps import CheckpointFn, saved_steps
from tillroll.llm.workers import iter_chunks, map_to_struct

THRESHOLD = 0.5
SCORES_SCHEMA = "score double, predicted int, clauses array<struct<start: int, end: int, kind: string, score: double>>"
# A clause with this score, such as a threat or a direct insult, makes a text toxic regardless of its length.
DECISIVE_CLAUSE_SCORE = 2.75
# Prior for the log-odds of toxicity: the intercept, then the coefficients of log evidence and log length.
PRIOR_COEFFICIENTS = (-4.0, 8.0, -1.5)
PRIOR_STRENGTH = 0.2

# Lexicon learning. A document gives an entry one vote per distinct matching word, capped at MAX_VOTES.
# Near-duplicates with the same label count as a single document containing the union of their words.
# An entry's lift is the ratio of its vote rate in toxic documents to its vote rate in clean documents.
MAX_VOTES = 3
MIN_LIFT = 4.0
HALF_CONFIDENCE_LIFT = 8.0
MIN_LOG_LIKELIHOOD = 9.0
COVERED_DISCOUNT = 0.5
MIN_RELATIVE_GAIN = 0.6
LEARNED_WEIGHT = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar and a logistic regression on its evidence. The defaults work for English without training."""

    grammar: Grammar = field(default_factory=Grammar)
    curve: tuple[float, float, float] = PRIOR_COEFFICIENTS

    def judge(self, text: bytes) -> tuple[float, int, list]:
        clauses, features = _extract_features(text, self.grammar)
        log_odds = sum(
            coefficient * value
            for coefficient, value in zip(self.curve, features, strict=True)
        )
        max_score = max((score for *_, score in clauses), default=0.0)
        score = (
            max(
                0.5 + 0.5 * math.tanh(log_odds / 2),
                max_score / (max_score + DECISIVE_CLAUSE_SCORE),
            )
            if clauses
            else 0.0
        )
        return score, int(score >= THRESHOLD), clauses


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and the matched ``clauses`` for the full ``text``.

    A text with no matched clause, such as a null or empty one, scores 0. Every row is scored, including duplicates.
    Existing columns with these three names are overwritten; all others pass through.
    """
    return with_struct_fields(
        documents, map_to_struct(encode_utf8(col("text")), model.judge, SCORES_SCHEMA)
    )


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score`` predicts to be toxic, leaving the rest unchanged."""
    result_col = temp_column_name()
    scored = documents.withColumn(
        result_col, map_to_struct(encode_utf8(col("text")), model.judge, SCORES_SCHEMA)
    )
    return scored.filter(scored[result_col]["predicted"] == 0).drop(result_col)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    block_entries: int = 2000,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (doc_id, toxic).

    At most ``max_examples`` per class are used, sampled by a hash of the id. All their discriminative words and stems
    are considered for the lexicon, ``block_entries`` at a time. Null labels and ids are ignored, conflicting labels
    resolve to 1, and identical texts are deduplicated. If either class is missing, the default model is returned.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    clean, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", encode_utf8(col("text")).alias("text"))
    labelled = texts.join(broadcast(clean.unionByName(toxic)), "doc_id")
    with saved_steps(documents.sparkSession, "toxicity") as checkpoint:
        distinct_texts = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        examples = checkpoint(
            distinct_texts.withColumn("doc_id", monotonically_increasing_id())
        )
        if tuple(examples.agg(F.min("toxic"), F.max("toxic")).first()) != (0, 1):
            return ToxicityModel()
        grammar = Grammar(
            _learn_lexicon_weights(
                checkpoint(_deduplicate_examples(examples)), block_entries, checkpoint
            )
        )
        return ToxicityModel(grammar, _fit_logistic_regression(examples, grammar))


def _extract_features(
    content: bytes, grammar: Grammar
) -> tuple[list, tuple[float, float, float]]:
    """Return a text's matched clauses and its logistic regression features."""
    text = content.decode()
    clauses = grammar.matched_clauses(text)
    return clauses, (
        1.0,
        math.log1p(sum(score for *_, score in clauses)),
        math.log1p(len(text) / 1000),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Merge each group of near-duplicates into one row of distinct ``words`` per ``toxic`` label."""

    def extract_distinct_words(text: bytes) -> tuple[list[str]]:
        return (list(set(WORD_PATTERN.findall(normalise_text(text.decode())))),)

    groups = jaccard.groups(examples.select("doc_id", col("text").cast("string")))
    tokenized = with_struct_fields(
        examples,
        map_to_struct(col("text"), extract_distinct_words, "words array<string>"),
    )
    exploded = tokenized.join(broadcast(groups), "doc_id").select(
        "component_id", "toxic", explode("words").alias("word")
    )
    return (
        exploded.groupBy("component_id", "toxic")
        .agg(collect_set("word").alias("words"))
        .drop("component_id")
    )


def _get_entry_votes(words: list[str]) -> dict[str, int]:
    """Return a text's votes per lexicon entry. The empty-string key holds its distinct word count."""
    match_counts = Counter(
        entry for word in words for entry in get_candidate_entries(word)
    )
    return {entry: min(count, MAX_VOTES) for entry, count in match_counts.items()} | {
        "": len(words)
    }


def _remove_votes(votes: dict[str, int], selected_entry: str) -> int:
    """Subtract an entry's votes from itself, its prefixes and its extensions in place, and return that vote count."""
    removed = votes.get(selected_entry, 0)
    for entry in votes if removed else ():
        if entry and (
            entry.startswith(selected_entry) or selected_entry.startswith(entry)
        ):
            votes[entry] = max(votes[entry] - removed, 0)
    return removed


def _count_votes(examples: DataFrame, selected: list[str]) -> DataFrame:
    """Sum the ``clean`` and ``toxic`` votes left per ``entry`` after ``selected``, weighted as in ``_greedy_cover``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for word_lists in iter_chunks(
                    batch["words"].filter(batch["toxic"].to_numpy() == label)
                ):
                    totals = Counter()
                    for votes in map(_get_entry_votes, word_lists):
                        weight = COVERED_DISCOUNT ** sum(
                            _remove_votes(votes, entry) > 0 for entry in selected
                        )
                        totals.update(
                            {
                                entry: weight * remaining
                                for entry, remaining in votes.items()
                                if remaining
                            }
                        )
                    counts = np.fromiter(totals.values(), float)
                    class_counts = {
                        "clean": counts * (1 - label),
                        "toxic": counts * label,
                    }
                    yield pa.record_batch({"entry": list(totals)} | class_counts)

    partial_counts = examples.mapInArrow(
        count_partition, "entry string, clean double, toxic double"
    )
    return partial_counts.groupBy("entry").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _learn_lexicon_weights(
    examples: DataFrame, block_entries: int, checkpoint: CheckpointFn
) -> dict[str, float]:
    """Learn weights for the entries that predict toxicity, and down-weight built-in words that do not.

    Entries are selected from a block of the top candidates. All candidates are then rescored for the next block,
    until none has enough gain.
    """
    votes = _count_votes(examples, [])
    votes = checkpoint(
        votes.filter((col("clean") + col("toxic") > MAX_VOTES) | (col("entry") == ""))
    )
    built_in_entries = [word + WORD_END for word in WORD_CLASSES["rude"].split()]
    vote_rows = sorted(votes.filter(col("entry").isin("", *built_in_entries)).collect())
    if not vote_rows or not vote_rows[0].clean or not vote_rows[0].toxic:
        return {}

    totals, *built_in_rows = vote_rows
    expected_votes = (col("clean") + 0.5) * (totals.toxic / totals.clean)
    eligible = votes.filter(
        (col("toxic") >= MIN_LIFT * expected_votes)
        & ~col("entry").isin(list(Grammar().lexicon))
    )
    eligible = eligible.withColumn(
        "surprise", col("toxic") * log(col("toxic") / expected_votes)
    )
    toxic, selected = examples.filter(col("toxic") == 1), list(built_in_rows)
    while True:
        block, max_excluded_gain = _select_top_candidates(
            checkpoint(
                _with_gains(eligible, toxic, selected, totals.clean, checkpoint)
            ),
            block_entries,
        )
        candidates = selected + block
        entries = [row.entry for row in candidates]
        clean_votes = np.array([row.clean for row in candidates])
        new_indices = list(
            _greedy_cover(
                entries,
                len(selected),
                *_build_vote_matrix(toxic, entries),
                clean_votes,
                totals.clean,
                max_excluded_gain,
            )
        )
        if not new_indices:
            break
        selected += [candidates[index] for index in new_indices]

    def confidence(row) -> float:
        """Return a confidence near 1 for an entry absent from clean texts, decreasing with its frequency in them."""
        return (row.toxic + 1) / (
            row.toxic
            + 1
            + HALF_CONFIDENCE_LIFT * row.clean * totals.toxic / totals.clean
        )

    return {row.entry: LEARNED_WEIGHT * confidence(row) for row in selected} | {
        row.entry: confidence(row) for row in built_in_rows
    }


def _with_gains(
    candidates: DataFrame,
    toxic: DataFrame,
    selected: list[Row],
    n_clean_words: float,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the candidates that still have toxic votes, with their current ``gain`` as in ``_greedy_cover``."""
    remaining = checkpoint(
        _count_votes(toxic, [row.entry for row in selected]).select(
            "entry", col("toxic").alias("left")
        )
    )
    n_toxic_words = remaining.filter(col("entry") == "").first()["left"]
    base_rate = max(n_toxic_words, 1.0) / (n_toxic_words + n_clean_words + 1.0)
    clean_votes = {row.entry: row.clean for row in selected}
    removed = {
        row.entry: count
        for row in selected
        if (count := _remove_votes(clean_votes, row.entry))
    }

    def get_deduction(other: Column, count: Column) -> Column:
        return when(
            col("entry").startswith(other) | other.startswith(col("entry")), count
        ).otherwise(0.0)

    deductions = zip_with(
        lit([*removed]).cast("array<string>"),
        lit([*removed.values()]).cast("array<double>"),
        get_deduction,
    )
    clean = (
        aggregate(deductions, col("clean"), lambda acc, x: greatest(acc - x, lit(0.0)))
        + 0.5
    )
    observed_rate = col("left") / (col("left") + clean)
    gain = col("left") * log(observed_rate / base_rate) + clean * log(
        (1 - observed_rate) / (1 - base_rate)
    )
    return candidates.join(remaining, "entry").withColumn(
        "gain", when(observed_rate > base_rate, gain).otherwise(0.0)
    )


def _select_top_candidates(
    candidates: DataFrame, top_k: int
) -> tuple[list[Row], float]:
    """Return the ``top_k`` candidates by gain together with their stems, and the highest gain among the rest."""
    top = candidates.orderBy(
        desc("gain"), desc("surprise"), F.length("entry").desc(), "entry"
    ).limit(top_k)
    entry_and_stems = array(
        "entry", *(substring("entry", 1, length) for length in STEM_LENGTHS)
    )
    block_keys = broadcast(top.select(explode(entry_and_stems).alias("entry")))
    block = candidates.join(block_keys, "entry", "left_semi").collect()
    max_excluded_gain = (
        candidates.join(block_keys, "entry", "left_anti").agg(F.max("gain")).first()[0]
    )
    return (
        sorted(block, key=lambda row: (-row.surprise, -len(row.entry), row.entry)),
        max_excluded_gain or 0.0,
    )


def _build_vote_matrix(
    examples: DataFrame, entries: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the example-by-entry vote matrix and each example's distinct word count."""

    def encode_votes(words: list[str]) -> tuple[int, bytes]:
        votes = _get_entry_votes(words)
        return votes[""], bytes(votes.get(entry, 0) for entry in entries)

    vote_vectors = examples.select(
        map_to_struct(col("words"), encode_votes, "size long, votes binary")
    )
    word_counts, rows = zip(
        *sorted(row[0] for row in vote_vectors.collect()), strict=True
    )
    return np.frombuffer(b"".join(rows), np.uint8).reshape(
        len(rows), len(entries)
    ), np.array(word_counts)


def _greedy_cover(
    entries: list[str],
    n_preselected: int,
    votes: np.ndarray,
    word_counts: np.ndarray,
    clean_votes: np.ndarray,
    n_clean_words: float,
    max_excluded_gain: float,
) -> Iterator[int]:
    """Greedily select entries beyond the first ``n_preselected`` and yield their indices.

    ``votes`` has a row per toxic text and a column per entry. A text is down-weighted for each selected entry it
    contains. This excludes harmless words that merely co-occur with offensive ones, as all words of a heavily
    duplicated toxic text do. A selected entry's votes are also subtracted from its prefixes and extensions, which
    must then qualify on their remaining votes.

    ``max_excluded_gain`` is the best gain outside ``entries``. After the first pick, selection stops if it is higher.
    """
    votes, clean_votes, weights = (
        votes.astype(np.float32),
        clean_votes.copy(),
        np.ones(len(votes), np.float32),
    )

    def select_entry(index: int) -> None:
        weights[votes[:, index] > 0] *= COVERED_DISCOUNT
        related = [
            entry.startswith(entries[index]) or entries[index].startswith(entry)
            for entry in entries
        ]
        votes[:, related] = np.maximum(votes[:, related] - votes[:, [index]], 0)
        clean_votes[related] = np.maximum(clean_votes[related] - clean_votes[index], 0)

    for index in range(n_preselected):
        select_entry(index)
    for iteration in range(len(entries) - n_preselected):
        base_rate = max(weights @ word_counts, 1.0) / (
            weights @ word_counts + n_clean_words + 1.0
        )
        toxic, clean = np.maximum(weights @ votes, 1e-9), clean_votes + 0.5
        observed_rate = toxic / (toxic + clean)
        gains = toxic * np.log(observed_rate / base_rate) + clean * np.log(
            (1 - observed_rate) / (1 - base_rate)
        )
        gains[observed_rate <= base_rate] = 0
        if gains.max() < MIN_LOG_LIKELIHOOD or (
            iteration and gains.max() < max_excluded_gain
        ):
            return
        # One of a stem's many extensions will score highest by chance, so prefer a stem with nearly the same gain.
        top_entry, shortlist = entries[gains.argmax()], np.flatnonzero(
            gains >= MIN_RELATIVE_GAIN * gains.max()
        )
        stem_indices = (
            index for index in shortlist if top_entry.startswith(entries[index])
        )
        best_index = max(stem_indices, key=lambda index: gains[index] * toxic[index])
        yield best_index
        select_entry(best_index)


def _fit_logistic_regression(
    examples: DataFrame, grammar: Grammar
) -> tuple[float, float, float]:
    """Fit a logistic regression on the examples with a matched clause, regularized towards the prior coefficients."""

    def featurize(text: bytes) -> tuple[float, float, float]:
        return _extract_features(text, grammar)[1]

    featurized = with_struct_fields(
        examples,
        map_to_struct(
            col("text"), featurize, "one double, evidence double, length double"
        ),
    )
    rows = (
        featurized.filter(col("evidence") > 0)
        .select("one", "evidence", "length", "toxic")
        .collect()
    )
    training_data = np.array(sorted(rows), float).reshape(-1, 4)
    features = training_data[:, :3]
    labels = training_data[:, 3]
    # Steps based on a fixed upper bound on the Hessian never overshoot, even when the classes are separable.
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + PRIOR_STRENGTH * np.eye(3)
    )
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(2000):
        residuals = labels - (0.5 + 0.5 * np.tanh(features @ coefficients / 2))
        coefficients += inv_hessian_bound @ (
            features.T @ residuals
            - PRIOR_STRENGTH * (coefficients - PRIOR_COEFFICIENTS)
        )
    return tuple(coefficients.tolist())
