"""URL filtering by explicit rules, falling back to a logistic regression on hashed character n-grams.

Feature extraction, training and scoring all run in the JVM, and scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from tillroll.llm.columns import ascii_lower, temp_column_name

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def fit(
    examples: DataFrame, n_features: int = 1 << 16, reg_param: float = 1e-4
) -> LogisticRegressionModel | None:
    """Train a model on all ``examples`` (url, blocked), ignoring null labels. Return None if no rows are labelled."""
    labelled = examples.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna(subset="label")
    if labelled.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial", regParam=reg_param, standardization=False, maxIter=25
    )
    model = estimator.fit(_with_features(labelled, "features", n_features))
    # The training summary references the session, which cannot be serialized once it has observed any metrics.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model


def judge(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: LogisticRegressionModel | None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule``, the model's ``score`` and the ``verdict``.

    If several rules match, the longest wins; ties go to the longer host, then to the blocking rule. If none matches,
    ``rule`` is null and the URL is blocked when its score is at least ``threshold``. The score is 0 without a model,
    or for a URL with neither host nor path, such as null. Every row is classified, including duplicates. Existing
    columns with these five names are overwritten; all others pass through.
    """
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    scored = (
        parsed.withColumn("score", lit(0.0))
        if model is None
        else _with_score(parsed, model)
    )
    rule = _find_matching_rule(rules, col("host"), col("path"))
    model_verdict = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "rule": concat(rule["host"], rule["path"]),
            "verdict": coalesce(rule["verdict"], model_verdict),
        }
    )


def _find_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = array(
        *(struct(lit(rule.verdict), lit(rule.host), lit(rule.path)) for rule in ranked)
    )

    def matches(rule: Column) -> Column:
        return concat(lit("."), host).endswith(
            concat(lit("."), rule["host"])
        ) & path.startswith(rule["path"])

    return get(
        F.filter(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches,
        ),
        0,
    )


def _with_score(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    features_col = temp_column_name()
    probability_col = temp_column_name()
    params = {model.featuresCol: features_col, model.probabilityCol: probability_col}
    params |= {model.rawPredictionCol: "", model.predictionCol: ""}
    predictions = model.transform(
        _with_features(df, features_col, model.numFeatures), params
    )
    score = when(
        concat("host", "path") != "", vector_to_array(col(probability_col))[1]
    ).otherwise(0.0)
    return predictions.withColumn("score", score).drop(features_col, probability_col)


def _with_features(df: DataFrame, output_col: str, n_features: int) -> DataFrame:
    """Add a binary vector of the URL's hashed n-grams. A word yields the same features in the host and the path."""

    def extract_ngrams(part: Column) -> Column:
        padded = concat(
            lit("."), regexp_replace(ascii_lower(part), r"\p{Punct}+", "."), lit(".")
        )
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
            for length in NGRAM_LENGTHS
        )
        return concat(*ngrams)

    terms_col, url = temp_column_name(), col("url")
    with_terms = df.withColumn(
        terms_col,
        concat(extract_ngrams(extract_host(url)), extract_ngrams(extract_path(url))),
    )
    return (
        HashingTF(
            inputCol=terms_col,
            outputCol=output_col,
            numFeatures=n_features,
            binary=True,
        )
        .transform(with_terms)
        .drop(terms_col)
    )
