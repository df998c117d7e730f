"""Corpus pipeline: filter out toxic, low-quality, near-duplicate and contaminated documents, then tokenize the rest.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels`` and ``benchmark``
tables. The first four stages filter rows, leave all columns unchanged and are fitted only on their own input. Null and
empty texts are non-toxic, fail the quality rules, never count as near-duplicates and encode to just the EOS id.
Duplicate rows get the same result, and the deduplication stage keeps one of them. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, jaccard, quality, queries, toxicity
from tillroll.runtime import materialize
from tillroll.sources.datasets import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, based on their abusive clauses."""
    return toxicity.without_toxic(
        docs, queries.fit_toxicity_model(docs, load(spark, sf_dir, "labels"))
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to those labelled as high quality."""
    return quality.remove_low_quality(
        docs, queries.fit_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 13-grams from benchmark items cover at least 5% of the words."""
    return decontamination.remove_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids, their byte offsets, and digests of the ids and the decoded text."""
    return queries.with_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
