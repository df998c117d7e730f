"""Text quality filtering with count-based heuristics and a trusted-to-raw corpus likelihood ratio.

Both corpora are modelled as multinomials over hashed unigrams and bigrams (Xie et al., 2023). Punctuation runs are
also tokens, to capture symbol noise. Counts cover all documents, and filtering uses a fixed threshold, not sampling.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.columns import temp_column_name, encode_utf8, with_struct_fields
from tillroll.llm.hashing import hash_ngrams, hash_tokens
from tillroll.llm.workers import map_to_struct, tally

ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double"""
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
TOKEN_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")


@dataclass(frozen=True)
class QualityModel:
    """Trusted-to-raw log-likelihood ratios per hash bucket, and the minimum mean required to keep a document."""

    log_ratios: np.ndarray
    threshold: float

    def judge(self, text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        n_repeated = _count_repeated_words(words)
        base_failed = len(
            words
        ) < MIN_WORDS or 100 * n_repeated > MAX_REPEAT_PERCENT * len(words)
        log_ratio = (
            self.log_ratios[ngram_buckets(text, len(self.log_ratios))].mean().item()
            if words
            else 0.0
        )
        passes_filter = not base_failed and log_ratio >= self.threshold
        counts = (
            len(words),
            len(b"".join(words).decode()),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
        )
        return *counts, base_failed, passes_filter, log_ratio


def fit(
    raw: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 14,
    threshold: float = -0.35,
) -> QualityModel:
    """Fit a quality model from the n-gram counts in the ``text`` of all raw and trusted rows.

    Trusted counts are smoothed towards the raw distribution, so a small trusted set gives a conservative model and an
    empty one rejects nothing by score. The threshold is in nats per n-gram. It is negative because good text that is
    underrepresented in the trusted set scores just below 0, while noise scores far lower.
    """
    raw_counts, trusted_counts = (
        tally(
            df,
            encode_utf8(col("text")),
            lambda text: ngram_buckets(text, n_buckets),
            n_buckets,
        )
        for df in (raw, trusted)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    trusted_probs = (trusted_counts + 1) / (trusted_counts.sum() + n_buckets)
    trusted_weight = trusted_counts.sum() / (trusted_counts.sum() + n_buckets / 4)
    return QualityModel(
        np.log(trusted_weight * trusted_probs / raw_probs + 1 - trusted_weight),
        threshold,
    )


def assess_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metrics and flags for the full ``text``, splitting words on ASCII whitespace.

    ``n_words``, ``word_chars``  number of words, and of code points in those words
    ``n_symbols``                number of characters from ``#*$%&|<>``
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``           number of words covered by repeated 5-grams
    ``base_failed``              fewer than 10 words, or more than 20% of words repeated
    ``log_ratio``                mean log-likelihood ratio of the n-grams, or 0 if there are none
    ``kept``                     not ``base_failed``, and ``log_ratio`` at or above the model's threshold

    Null text has no words and therefore fails. Rows are not deduplicated. Other columns are preserved unless their
    names collide with the output columns.
    """
    return with_struct_fields(
        documents,
        map_to_struct(encode_utf8(col("text")), model.judge, ASSESSMENT_SCHEMA),
    )


def remove_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the input rows that ``assess_quality`` would flag as ``kept``, without adding columns."""
    assessment_col = temp_column_name()
    assessed = documents.withColumn(
        assessment_col,
        map_to_struct(encode_utf8(col("text")), model.judge, ASSESSMENT_SCHEMA),
    )
    return assessed.filter(assessed[assessment_col]["kept"]).drop(assessment_col)


def ngram_buckets(text: bytes, n_buckets: int) -> np.ndarray:
    unigrams = hash_tokens(TOKEN_PATTERN.findall(text.lower()))
    return (
        np.concatenate((unigrams, hash_ngrams(unigrams, 2))) % np.uint64(n_buckets)
    ).view(np.int64)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(REPEAT_WINDOW)), strict=False)
    )
    ngram_counts = Counter(ngrams)
    n_repeated = end = 0
    for start, ngram in enumerate(ngrams if len(ngram_counts) < len(ngrams) else ()):
        if ngram_counts[ngram] > 1:
            n_repeated += start + REPEAT_WINDOW - max(start, end)
            end = start + REPEAT_WINDOW
    return n_repeated
