"""Detect benchmark passages in a training corpus by winnowing, using only built-in Spark functions.

The minimum of every w consecutive k-gram hashes is kept as a fingerprint (Schleimer, Wilkerson and Aiken, 2003).
Two texts that share w + k - 1 consecutive words therefore share a fingerprint within those words. Each fingerprint
that a document shares with the benchmark is extended to its surrounding word windows, which are then matched exactly
against the benchmark's windows. No shared window is missed, and hash collisions cause no false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.columns import index_range, let, words
from tillroll.llm.steps import is_broadcastable, broadcast_if_small
from tillroll.runtime import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# A fingerprint is packed into one long: the k-gram hash in the high bits and its position in this many low bits.
POSITION_BITS = 30


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Compute the overlap of each row of ``documents`` (doc_id, text) with ``benchmark`` (item_id, text).

    Each item is split into sliding windows of ``window_size`` words; a shorter item is one window, and an item without
    words has none. A document word is a hit if it falls within an occurrence of any window. The output columns are
    ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted), ``spans`` (zero-based ranges of consecutive hits) and
    ``contaminated`` (true if there are hits and they make up at least ``min_percent`` of the words).

    Null text has no words. Each row is evaluated on its own text, even if its doc_id is null or duplicated. Duplicate
    items count once, and an item with a null item_id produces hits but is not listed. Other columns are ignored.
    """
    word_counts = documents.select(
        _document_join_key(), size(words(col("text"))).cast("long").alias("n_words")
    )
    hits = _find_hits(documents, benchmark, window_size).drop("n_words")
    hit_words = coalesce("hit_words", array())
    return word_counts.join(hits, "document", "left").select(
        "document.doc_id",
        "n_words",
        size(hit_words).cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        _group_consecutive_positions(hit_words).alias("spans"),
        _is_contaminated(hit_words, min_percent).alias("contaminated"),
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag and return the rest unchanged."""
    contaminated = _find_hits(documents, benchmark, window_size).filter(
        _is_contaminated(col("hit_words"), min_percent)
    )
    contaminated_keys = broadcast_if_small(
        materialize(contaminated.select("document.*"), "contaminated")
    )
    join_condition = documents.doc_id.eqNullSafe(contaminated_keys.doc_id) & (
        xxhash64(documents.text) == contaminated_keys.version
    )
    return documents.join(contaminated_keys, join_condition, "left_anti")


def winnow(tokens: Column, span: int) -> Column:
    """Select fingerprints from an array of words so that every ``span`` consecutive words contain at least one."""
    k = _ngram_size(span)
    w = span - k + 1

    def hash_kgrams(hashes: Column) -> Column:
        def hash_kgram(start: Column) -> Column:
            return (
                shiftleft(
                    xxhash64(*(hashes[start + offset] for offset in range(k))),
                    POSITION_BITS,
                )
                + start
            )

        return transform(index_range(size(hashes) - k + 1), hash_kgram)

    def sliding_min(hashes: Column) -> Column:
        return transform(
            index_range(size(hashes) - w + 1),
            lambda start: least(*(hashes[start + i] for i in range(w))),
        )

    kgram_hashes = let(transform(tokens, lambda token: xxhash64(token)), hash_kgrams)
    return array_distinct(let(kgram_hashes, sliding_min)) if w > 1 else kgram_hashes


def _document_join_key() -> Column:
    """Build a join key from doc_id and a hash of the text. Wrapping them in a struct makes the join null-safe."""
    return struct("doc_id", xxhash64("text").alias("version")).alias("document")


def _ngram_size(span: int) -> int:
    return span // 2 + 1


def _find_hits(
    documents: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    """Return ``n_words``, ``hit_words`` (sorted positions) and ``item_ids`` for each ``document`` with a hit."""
    items = benchmark.select("item_id", words(col("text")).alias("words")).filter(
        size("words") > 0
    )
    items = materialize(
        items.withColumn("length", least(size("words"), lit(window_size))), "benchmark"
    )
    tokenized_docs = documents.select(
        _document_join_key(), words(col("text")).alias("words")
    )

    # Items shorter than a window need denser fingerprints. Lengths within a factor of two share one pass.
    lengths_by_span: dict[int, list[int]] = {}
    for (length,) in sorted(items.select("length").distinct().collect()) or [
        (window_size,)
    ]:
        span = next((span for span in lengths_by_span if length <= 2 * span), length)
        lengths_by_span.setdefault(span, []).append(length)
    candidate_dfs = (
        _find_extended_hits(tokenized_docs, items, span, lengths)
        for span, lengths in lengths_by_span.items()
    )

    window_starts = items.select(
        "*", explode(index_range(size("words") - col("length") + 1)).alias("start")
    )
    passage = array_join(F.slice("words", col("start") + 1, col("length")), " ")
    benchmark_windows = window_starts.select(
        "item_id", passage.alias("passage")
    ).distinct()
    matches = reduce(DataFrame.unionByName, candidate_dfs).join(
        benchmark_windows, "passage"
    )
    hit_ranges = collect_set(struct("first", "last"))
    hit_positions = flatten(
        transform(hit_ranges, lambda hit: sequence(hit["first"], hit["last"]))
    )
    return matches.groupBy("document").agg(
        F.max("n_words").alias("n_words"),
        sort_array(array_distinct(hit_positions)).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _find_extended_hits(
    tokenized_docs: DataFrame, items: DataFrame, span: int, lengths: list[int]
) -> DataFrame:
    """Return candidate windows of the given lengths that share a fingerprint with an item of one of those lengths."""
    k, max_length = _ngram_size(span), max(lengths)
    fingerprint = shiftright("mark", POSITION_BITS).alias("fingerprint")
    position = col("mark").bitwiseAND((1 << POSITION_BITS) - 1).cast("int")

    def explode_fingerprints(df: DataFrame) -> DataFrame:
        return df.withColumn("marks", winnow(col("words"), span)).withColumn(
            "mark", explode_outer("marks")
        )

    item_fingerprints = materialize(
        explode_fingerprints(items.filter(col("length").isin(lengths)))
        .select(fingerprint)
        .distinct(),
        "prints",
    )
    if is_broadcastable(item_fingerprints):
        item_fingerprints = broadcast(item_fingerprints)
    else:
        # Context makes each row many times larger, so prefilter documents on fingerprints alone to reduce the shuffle.
        doc_hash = xxhash64("document")
        prefilter_matches = (
            explode_fingerprints(tokenized_docs)
            .select(doc_hash.alias("suspect"), fingerprint)
            .join(item_fingerprints, "fingerprint", "left_semi")
        )
        candidate_keys = broadcast_if_small(
            materialize(prefilter_matches.select("suspect").distinct(), "suspects")
        )
        tokenized_docs = tokenized_docs.join(
            candidate_keys, doc_hash == col("suspect"), "left_semi"
        )
    context_start = greatest(position + k - max_length, lit(0))
    doc_fingerprints = explode_fingerprints(tokenized_docs).select(
        "document",
        fingerprint,
        position.alias("position"),
        size("words").cast("long").alias("n_words"),
        context_start.alias("context_start"),
        F.slice(
            "words", context_start + 1, position + max_length - context_start
        ).alias("context"),
    )
    matched_fingerprints = doc_fingerprints.join(
        item_fingerprints, "fingerprint", "left_semi"
    )

    window_offsets = [
        struct(lit(lookback).alias("back"), lit(length).alias("length"))
        for length in lengths
        for lookback in range(length - k + 1)
    ]
    first = col("position") - col("back")
    last = first + col("length") - 1
    passage = array_join(
        F.slice("context", first - col("context_start") + 1, col("length")), " "
    )
    in_bounds = (first >= 0) & (last < col("n_words"))
    return matched_fingerprints.select("*", inline(array(*window_offsets))).select(
        "document",
        "n_words",
        first.alias("first"),
        last.alias("last"),
        when(in_bounds, passage).alias("passage"),
    )


def _group_consecutive_positions(positions: Column) -> Column:
    """Group sorted, distinct positions into contiguous ranges."""
    starts = F.filter(
        positions,
        lambda position, index: ~get(positions, index - 1).eqNullSafe(position - 1),
    )
    ends = F.filter(
        positions,
        lambda position, index: ~get(positions, index + 1).eqNullSafe(position + 1),
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first_word"), last.alias("last_word")),
    )


def _is_contaminated(hit_words: Column, min_percent: int) -> Column:
    n_hit = size(hit_words).cast("long")
    return (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
