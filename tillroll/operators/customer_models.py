"""Customer models, trained with MLlib on one feature row per customer.

Both predictions are backtests: the last ``horizon_days`` of sales are held out, and the actual outcome is returned
with the prediction. Training labels come from the last horizon of the remaining history, or from its second half if
it spans less than two horizons. Predictions trained on a shorter label window are scaled up to the horizon.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    datediff,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    least,
    lit,
)

from tillroll.functions import money
from tillroll.runtime import cached, materialize, run_together

# Larger quantities are data entry errors and would dominate any model.
MAX_QUANTITY = 10_000
HORIZON_DAYS = 90
# Two synthetic customers, one active and one churned, are always added to the training set as a prior. They have a
# negligible effect on large datasets, and keep the model's ranking sensible when there is little or no data.
PRIOR_EXAMPLES_SQL = """
    SELECT * FROM VALUES (1, 60, 4L, 4L, 200D, 100D, true), (60, 60, 1L, 1L, 20D, 0D, false)
    AS prior(recency_days, tenure_days, orders, recent_orders, spend, later_spend, bought_again)
"""

LinearModel = LinearRegressionModel | LogisticRegressionModel

_SEGMENT_FEATURES = ("recency_days", "orders", "spend")
_RETURN_FEATURES = ("recency_days", "tenure_days", "orders", "recent_orders")
_SPEND_FEATURES = ("spend", "tenure_days", "orders", "recent_orders")


def purchases(fact: DataFrame) -> DataFrame:
    """Return the lines of known customers, excluding cancellations and outlier quantities."""
    return fact.filter(
        f"customer_id IS NOT NULL AND NOT is_cancellation AND quantity <= {MAX_QUANTITY}"
    )


def _last_purchase_date(purchase_lines: DataFrame) -> date | None:
    return purchase_lines.agg(F.max("date")).first()[0]


def profiles(
    purchase_lines: DataFrame,
    days_back: Sequence[int] = (0,),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build customer features and labels at each cutoff, given as ``days_back`` before the last purchase date.

    Labels for the latest cutoff use all later purchases; labels for earlier cutoffs stop at the latest cutoff.
    The result is materialized because training reads it many times.
    """
    cutoffs = explode(array(*map(lit, days_back))).alias("days_back")
    lines_by_cutoff = purchase_lines.select(
        "*",
        datediff(lit(_last_purchase_date(purchase_lines)), "date").alias("days_ago"),
        cutoffs,
    ).selectExpr("*", "days_ago - days_back AS age")
    orders = (
        lines_by_cutoff.filter(
            f"days_back = {min(days_back)} OR days_ago >= {min(days_back)}"
        )
        .groupBy("days_back", "customer_id", "invoice_no")
        .agg(
            expr("min(age) FILTER (WHERE age >= 0) AS newest"),
            expr("max(age) FILTER (WHERE age >= 0) AS oldest"),
            money.total_cents("line_amount", where="age >= 0").alias("cents"),
            money.total_cents("line_amount", where="age < 0").alias("later_cents"),
            expr("min(age) < 0 AS is_later"),
        )
    )
    customers = orders.groupBy("days_back", "customer_id").agg(
        F.min("newest").alias("recency_days"),
        F.max("oldest").alias("tenure_days"),
        F.count("newest").alias("orders"),
        expr(f"count_if(newest < {2 * horizon_days}) AS recent_orders"),
        money.total("cents / 100").alias("spend"),
        money.total("later_cents / 100").alias("later_spend"),
        bool_or("is_later").alias("bought_again"),
    )
    return materialize(customers.filter("orders > 0"), "profiles")


def _log_scale(column: str) -> Column:
    return expr(f"log1p(greatest({column}, 0))")


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(array(*map(_log_scale, features)))


def _feature_maxima(features: Sequence[str]) -> Column:
    """Return an aggregate expression for the maximum of each log-scaled feature."""
    return array(*(F.max(_log_scale(name)) for name in features))


def _linear_score(
    model: LinearModel, features: Sequence[str], upper_bounds: Sequence[float]
) -> Column:
    """Convert a fitted linear model to a column expression, so scoring stays in generated code.

    Customer histories are one horizon longer at scoring time than at training time. Features are clipped to their
    training maxima, or the model would mistake the longer history for a change in behaviour.
    """
    terms = zip(model.coefficients, features, upper_bounds, strict=True)
    return sum(
        (
            float(weight) * least(_log_scale(name), lit(bound))
            for weight, name, bound in terms
        ),
        model.intercept,
    )


class _Backtest(NamedTuple):
    examples: DataFrame  # Training set: profiles whose labels are known by the cutoff.
    customers: DataFrame  # Scoring set: profiles as of the cutoff.
    periods: float  # Ratio of the horizon to the training label window.


def _build_backtest(fact: DataFrame, horizon_days: int) -> _Backtest:
    purchase_lines = purchases(fact)
    history_days = (
        purchase_lines.agg(datediff(F.max("date"), F.min("date"))).first()[0] or 0
    )
    label_days = min(max((history_days - horizon_days + 1) // 2, 1), horizon_days)
    snapshots = profiles(
        purchase_lines, (horizon_days, horizon_days + label_days), horizon_days
    )
    prior = fact.sparkSession.sql(PRIOR_EXAMPLES_SQL)
    training_set = (
        snapshots.filter(col("days_back") > horizon_days)
        .select(*prior.columns)
        .union(prior)
    )
    return _Backtest(
        training_set,
        snapshots.filter(col("days_back") == horizon_days),
        horizon_days / label_days,
    )


def _fit_repurchase_probability(training_set: DataFrame) -> Column:
    """Fit a logistic regression and return an expression for the purchase probability within the label window."""
    features = _RETURN_FEATURES
    labelled = training_set.select(
        _feature_vector(features).alias("features"),
        expr("double(bought_again) AS label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
    return 1 / (
        1
        + exp(
            -_linear_score(
                model, features, training_set.agg(_feature_maxima(features)).first()[0]
            )
        )
    )


def _fit_repurchase_spend(training_set: DataFrame) -> Column:
    """Fit a regression and return an expression for spend given a purchase. The log scale limits outlier influence."""
    features = _SPEND_FEATURES
    buyers = training_set.filter("bought_again")
    labelled = buyers.select(
        _feature_vector(features).alias("features"),
        _log_scale("later_spend").alias("label"),
    )
    model = LinearRegression(regParam=0.01, solver="normal").fit(labelled)
    return greatest(
        expm1(
            _linear_score(
                model, features, buyers.agg(_feature_maxima(features)).first()[0]
            )
        ),
        lit(0.0),
    )


def repeat_purchase(fact: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's probability of buying again after the cutoff, with the actual outcome."""
    training_set, customers, periods = _build_backtest(fact, horizon_days)
    # If purchase rates are exponentially distributed across customers, the odds of a purchase grow linearly with time.
    window_probability = _fit_repurchase_probability(training_set)
    probability = F.round(
        periods * window_probability / (1 + (periods - 1) * window_probability), 6
    ).alias("probability")
    return customers.select(
        "customer_id", "orders", "recency_days", "bought_again", probability
    )


def value_forecast(fact: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's predicted and actual spend after the cutoff.

    The forecast is the purchase probability times the typical spend. Spend fitted on a log scale underestimates the
    mean, so the forecast suits ranking individual customers, but its sum is well below expected total sales.
    """
    training_set, customers, periods = _build_backtest(fact, horizon_days)
    window_probability, spend = run_together(
        fact.sparkSession,
        lambda: _fit_repurchase_probability(training_set),
        lambda: _fit_repurchase_spend(training_set),
    )
    return customers.select(
        "customer_id",
        col("spend").alias("past_value"),
        col("later_spend").alias("actual_value"),
        F.round(periods * window_probability * spend, 2).alias("predicted_value"),
    )


def segments(fact: DataFrame, count: int = 4, starts: int = 3) -> DataFrame:
    """Cluster customers by recency, orders and spend. K-means can hit local optima, so keep the best of a few runs."""
    customers = profiles(purchases(fact)).select("customer_id", *_SEGMENT_FEATURES)
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    unscaled = customers.withColumn("raw", _feature_vector(_SEGMENT_FEATURES))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        unscaled
    )

    with cached(scaler.transform(unscaled)) as scaled:

        def fit_kmeans(seed: int) -> KMeansModel:
            # The default solver fails if there are fewer distinct points than segments.
            return KMeans(
                k=count,
                seed=seed,
                maxIter=100,
                tol=0.01,
                solver="row",
                predictionCol="segment",
            ).fit(scaled)

        models = run_together(
            fact.sparkSession,
            *(lambda seed=seed: fit_kmeans(seed) for seed in range(starts)),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*customers.columns, "segment")
