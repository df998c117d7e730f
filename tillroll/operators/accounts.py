"""Group customer accounts that are linked by corrections reassigning lines from one to another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions import money
from tillroll.operators import changes
from tillroll.operators.graphs import connected_components, with_summary


def links(feed: DataFrame) -> DataFrame:
    """Return the distinct customer pairs (``low``, ``high``) between which an update reassigned a line."""
    return (
        feed.filter(
            col("change_type").isin(changes.UPDATE_PREIMAGE, changes.UPDATE_POSTIMAGE)
        )
        .groupBy("line_key", "commit_version")
        .agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("high"))
        .filter("low < high")
        .select("low", "high")
        .distinct()
    )


def group_linked_accounts(feed: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each linked customer with its group's id, size and total value."""
    members = connected_components(links(feed)).withColumnRenamed(
        "member", "customer_id"
    )
    customer_totals = invoices.groupBy("customer_id").agg(
        money.total_cents("amount").alias("cents")
    )
    groups = (
        members.join(customer_totals, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            money.total("cents / 100").alias("group_value"),
        )
    )
    return with_summary(members, "group_id", groups)
