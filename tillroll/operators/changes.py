"""Change data capture for any keyed table: upserts, the row-level changes they make, and their signs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lit

from tillroll.functions import clock
from tillroll.operators.fold import keep_latest

INSERT = "insert"
DELETE = "delete"
BEFORE = "update_preimage"
AFTER = "update_postimage"


def upsert(held: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """The incoming rows, and the held rows with other keys. Keys must be distinct and not null on either side."""
    image = _image(held, key)
    before = held.selectExpr(*key, f"{image} AS before")
    after = incoming.selectExpr(*key, f"{image} AS after")
    merged = before.join(after, list(key), "full").selectExpr(
        *key, "coalesce(after, before) AS image"
    )
    return merged.selectExpr(*key, "image.*").select(*held.columns)


def as_inserts(rows: DataFrame) -> DataFrame:
    """Rows as the feed that would put them into an empty table."""
    return rows.withColumn("change_type", lit(INSERT))


def new_images(feed: DataFrame) -> DataFrame:
    """The rows that a feed has put into its table."""
    return feed.filter(f"change_type IN ('{INSERT}', '{AFTER}')")


def old_images(feed: DataFrame) -> DataFrame:
    """The rows that a feed has taken out of its table."""
    return feed.filter(f"change_type IN ('{DELETE}', '{BEFORE}')")


def outcomes(feed: DataFrame) -> DataFrame:
    """The changes that tell what has become of their key: new images and deletes."""
    return feed.filter(f"change_type IN ('{INSERT}', '{AFTER}', '{DELETE}')")


def upsert_feed(
    held: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    step: str,
    only_later: bool = False,
) -> DataFrame:
    """The changes made by upserting rows with distinct keys. Each change carries the ``step`` of its cause.

    A new key gives an insert. A known key gives its image before and after, even if the two are equal, but with
    ``only_later`` only if the incoming step is greater than the held one.
    """
    image = _image(incoming, [*key, step])
    held_step = [f"{step} AS held_step"] if only_later else []
    images = incoming.selectExpr(*key, step, f"{image} AS after").join(
        held.selectExpr(*key, *held_step, f"{image} AS before"), list(key), "left"
    )
    return _as_changes(
        images.filter(f"(held_step >= {step}) IS NOT TRUE") if only_later else images,
        key,
        step,
    )


def stepwise_feed(
    held: DataFrame, incoming: DataFrame, key: Sequence[str], step: str
) -> DataFrame:
    """The changes of one ``upsert_feed`` after another, by ascending ``step``, all in a single pass.

    ``incoming`` has at most one row per key and step, so a key's window holds no more rows than there are steps.
    """
    image = _image(incoming, [*key, step])
    images = (
        incoming.selectExpr(*key, step, f"{image} AS after")
        .withColumn(
            "earlier", lag("after").over(Window.partitionBy(*key).orderBy(step))
        )
        .join(held.selectExpr(*key, f"{image} AS held"), list(key), "left")
        .selectExpr(*key, step, "coalesce(earlier, held) AS before", "after")
    )
    return _as_changes(images, key, step)


def net_changes(feed: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """A feed, cut to at most one change per key that has the effect of all of them.

    Each change carries its key's last step, which is the last column of ``order``.
    """
    step = order[-1]
    image = _image(feed, [*key, step, "change_type"])
    moment = f"struct({', '.join(order)}, sign)"
    ends = (
        expr(f"max_by({step}, {moment}) AS {step}"),
        expr(
            f"IF(min_by(sign, {moment}) < 0, min_by({image}, {moment}), NULL) AS before"
        ),
        expr(
            f"IF(max_by(sign, {moment}) > 0, max_by({image}, {moment}), NULL) AS after"
        ),
    )
    return _as_changes(signed(feed).groupBy(*key).agg(*ends), key, step)


def _image(rows: DataFrame, without: Sequence[str]) -> str:
    return f"struct({', '.join(name for name in rows.columns if name not in without)})"


def _as_changes(images: DataFrame, key: Sequence[str], step: str) -> DataFrame:
    kinds = f"""CASE WHEN before IS NULL AND after IS NULL THEN array() WHEN before IS NULL THEN array('{INSERT}')
        WHEN after IS NULL THEN array('{DELETE}') ELSE array('{BEFORE}', '{AFTER}') END"""
    image = f"IF(change_type IN ('{INSERT}', '{AFTER}'), after, before) AS image"
    return (
        images.selectExpr("*", f"explode({kinds}) AS change_type")
        .selectExpr(step, "change_type", *key, image)
        .selectExpr(step, "change_type", *key, "image.*")
    )


def signed(changes: DataFrame) -> DataFrame:
    """Changes with a ``sign``: 1 for what a table gained, -1 for what it lost. Other change types are dropped."""
    known = changes.filter(
        f"change_type IN ('{INSERT}', '{AFTER}', '{DELETE}', '{BEFORE}')"
    )
    return known.selectExpr(
        "*", f"IF(change_type IN ('{INSERT}', '{AFTER}'), 1, -1) AS sign"
    )


def since(changes: DataFrame, version: int | Column) -> DataFrame:
    """The changes of a version and of all later ones."""
    return changes.filter(col("commit_version") >= version)


def latest_version(changes: DataFrame) -> Column:
    """The highest version of a feed, as a scalar subquery."""
    return changes.agg(F.max("commit_version")).scalar()


def deciding_changes(
    changes: DataFrame, key: Sequence[str], order: Sequence[str] = ("commit_version",)
) -> DataFrame:
    """For each key, the change that settles its state. Within a version, a delete beats an update beats an insert."""
    precedence = f"array_position(array('{INSERT}', '{AFTER}', '{DELETE}'), change_type) AS precedence"
    candidates = changes.selectExpr("*", precedence).filter("precedence > 0")
    return keep_latest(candidates, key, [*order, "precedence"]).drop("precedence")


def version_history(
    changes: DataFrame, offset_minutes: int = clock.SHOP_OFFSET_MINUTES
) -> DataFrame:
    """One row per version of a feed: when it was committed, what it changed and whether it is the latest."""
    kind = col("change_type")
    versions = changes.groupBy("commit_version").agg(
        F.max("commit_ts").alias("commit_ts"),
        count_if(kind == INSERT).alias("inserts"),
        count_if(kind == AFTER).alias("updates"),
        count_if(kind == DELETE).alias("deletes"),
        count_if(~kind.isin(INSERT, AFTER, DELETE, BEFORE)).alias("other_rows"),
    )
    return versions.select(
        "commit_version",
        "commit_ts",
        clock.as_text(clock.ahead_of_utc("commit_ts", offset_minutes)).alias(
            "display_time"
        ),
        "inserts",
        "updates",
        "deletes",
        "other_rows",
        (col("commit_version") == latest_version(changes)).alias("is_latest"),
    )


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """The rows that two tables do not hold equally often; ``surplus`` is how many more the left one has."""
    both = left.withColumn("surplus", lit(1)).unionByName(
        right.withColumn("surplus", lit(-1))
    )
    return (
        both.groupBy(*left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )
