"""Corpus operators with production settings, exposed as queries of the form ``query(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). The TOKENIZER_DIR environment variable points to the
tokenizer files. For operators with large outputs, the queries return counts and digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    element_at,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tillroll.llm import (
    decontamination,
    extraction,
    jaccard,
    license_rules,
    licenses,
    pieces,
    quality,
    sharding,
    token_files,
    toxicity,
    urls,
)
from tillroll.llm.steps import broadcast_if_small
from tillroll.runtime import create_scratch_folder
from tillroll.sources.datasets import load

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece and return counts and digests."""
    encoded = with_pieces(load(spark, data_dir, "documents"))
    covered_bytes = (element_at("offsets", -1) - element_at("offsets", 1)).cast("long")
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        covered_bytes.alias("covered_bytes"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, with a count and digest of matched items."""
    overlap = decontamination.detect_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the 20% ``held_out`` split are excluded from training."""
    documents = load(spark, data_dir, "documents")
    scored = toxicity.score(
        documents, fit_toxicity_model(documents, load(spark, data_dir, "labels"))
    )
    n_clauses = size("clauses").alias("n_clauses")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", n_clauses
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and score it against the documents labelled as high quality."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return quality.assess_quality(
        documents, fit_quality_model(documents, load(spark, data_dir, "labels"))
    ).drop("text")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read back the per-document metadata."""
    path = f"{create_scratch_folder(spark, 'token-files')}/tokens"
    token_files.write(
        load(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return token_files.read(spark, path, with_ids=False)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as 24 shards of equal row counts, clustered by language, source and length."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded = sharding.write(
        load(spark, data_dir, "documents"),
        path,
        SHARD_DIMENSIONS,
        SHARDS,
        size="n_chars",
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_main_texts(load(spark, data_dir, "pages"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence mentions in each document. The four most common names are reported even when suppressed."""
    common_rule_ids = [
        license_rules.RULES.index(rule) for rule in license_rules.COMMON_NAMES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(common_rule_ids)
    )
    return licenses.detect_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).cast("long").alias("first_word"),
        array_max(base_detections["first_word"]).cast("long").alias("last_word"),
        _join_sorted_distinct(base_detections["label"]).alias("base_labels"),
        _join_sorted_distinct(concat(base_detections["label"], "labels")).alias(
            "labels"
        ),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard.groups(
        load(spark, data_dir, "documents"),
        jaccard.JaccardSettings(width=4, similarity=0.85),
    )


def url_verdicts(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on ``examples`` (url, blocked)."""
    classified = urls.judge(pages, URL_RULES, urls.fit(examples))
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    return toxicity.fit(documents, labels.filter(~_is_held_out()))


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    trusted_ids = broadcast_if_small(
        labels.filter(col("quality") == 1).select("doc_id")
    )
    return quality.fit(documents, documents.join(trusted_ids, "doc_id", "left_semi"))


def with_pieces(documents: DataFrame) -> DataFrame:
    """Return each document's ``ids``, ``offsets``, token count, and digests of the ids and decoded text."""
    encoded = pieces.encode(
        documents.select("doc_id", "text"),
        get_tokenizer_path(PIECE_MODEL),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        "offsets",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


# DuckDB reference queries for the columns that SQL can express. Tests compare the Spark results against them.

_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
),
places AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM places JOIN windows USING (passage)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[i : i + 4] FOR i IN range(1, len(words) - 3)]) AS passage
    FROM texts
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
totals AS (SELECT doc_id, count(DISTINCT start + step) AS covered FROM repeated, range(5) steps(step) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN totals USING (doc_id)
"""

COMMON_LICENSE_NAMES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
phrases(phrase, label) AS (VALUES
    (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
    (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase]) AS start
    FROM texts, phrases
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""
