"""Exact Jaccard similarity join on word shingles, with near-duplicate clustering.

Similar pairs of distinct shingle sets are found with a signature tree (see ``signature_tree``). A single tree over the
whole corpus would have all bits set in its upper nodes, so Spark first distributes the sets into cells, each with its
own tree, such that any two similar sets share at least one cell:

1. Deduplication: identical sets are represented by the one with the smallest doc_id.
2. Screening: a set with too many corpus-unique shingles cannot have a match. Counting only the shingles in one part of
   the hash range is enough to prune most sets; the remaining candidates continue with all their shingles.
3. Prefix filtering: with shingles ordered by ascending corpus frequency, similar sets share a shingle in their
   prefixes (Xiao et al., 2008). Sets that do so form a neighbourhood.
4. Blocking: a large neighbourhood is split into blocks of bounded size, and each cell holds one or two blocks.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillroll.llm.columns import encode_utf8, with_struct_fields
from tillroll.llm.hashing import hash_ngrams, hash_tokens
from tillroll.llm.signature_tree import find_component_roots, find_similar_sets
from tillroll.llm.steps import CheckpointFn, broadcast_if_small, saved_steps
from tillroll.llm.workers import map_to_struct
from tillroll.operators.graphs import connected_components, with_summary
from tillroll.runtime import materialize

# Fraction of the hash range used for screening (step 2), as a multiple of the maximum Jaccard distance.
SCREENING_MARGIN = 1.6


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Texts match if their ``width``-word shingle sets have Jaccard similarity >= ``similarity``.

    ``block_sets`` and ``block_shingles`` are approximate limits on block size. They do not affect the results.
    """

    width: int = 5
    similarity: float = 0.8
    block_sets: int = 512
    block_shingles: int = 250_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must lie above 0 and not above 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)


def groups(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text), returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest doc_id in the document's connected component. A null text or one without words
    matches nothing. Rows sharing a doc_id count as one document, represented by the text with the smallest hash; each
    still gets an output row. A null doc_id matches nothing and has a null component. Other columns are ignored.
    """
    with _Join.prepared(documents, settings) as join:
        labelled = join.rows.join(join.components(), "doc_id", "left")
        return materialize(
            labelled.select("doc_id", col("size").alias("n_shingles"), "component_id"),
            "groups",
        )


def remove_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one unchanged row with the smallest doc_id per cluster (see ``groups``), and all rows with a null doc_id."""
    id_counts = (
        groups(documents, settings)
        .groupBy(col("doc_id").alias("id"), "component_id")
        .count()
    )
    is_root = col("id") == col("component_id")
    dup_ids = materialize(
        id_counts.filter(~is_root | (col("count") > 1)).select(
            "id", is_root.alias("stays")
        ),
        "copies",
    )
    unique_rows = documents.join(
        broadcast_if_small(dup_ids), documents.doc_id == dup_ids.id, "left_anti"
    )
    repeated_ids = dup_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = documents.join(
        broadcast_if_small(repeated_ids),
        documents.doc_id == repeated_ids.id,
        "left_semi",
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        min_by(struct("*"), xxhash64("text")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def pairs(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return matching pairs as ``low`` and ``high`` doc_id with their ``similarity``.

    Documents with identical sets are paired with their representative (the smallest doc_id), and similar
    representatives with each other. The output can be quadratic in the number of near duplicates; ``groups`` does not
    need every pair. Nulls, empty texts and repeated doc_ids are handled as in ``groups``.
    """
    with _Join.prepared(documents, settings) as join:
        exact_pairs = join.documents.filter(col("original") < col("doc_id")).select(
            "original", "doc_id", lit(1.0)
        )
        return materialize(join.all_links().union(exact_pairs), "pairs")


def link_counts(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other documents it matches directly.

    Exact duplicates are counted without enumerating their pairs; otherwise the cost is the same as for ``pairs``.
    Nulls, empty texts and repeated doc_ids are handled as in ``groups``.
    """
    with _Join.prepared(documents, settings) as join:
        doc_counts = (
            join.documents.dropna(subset="original").groupBy("original").count()
        )
        symmetric_edges = join.all_links().selectExpr(
            "stack(2, low, high, high, low) AS (original, partner)"
        )
        match_counts = (
            with_summary(symmetric_edges, "partner", doc_counts)
            .drop("partner")
            .unionByName(doc_counts)
        )
        degrees = match_counts.groupBy("original").agg(
            (F.sum("count") - 1).alias("n_links")
        )
        result = join.rows.select("doc_id").join(
            with_summary(join.documents, "original", degrees), "doc_id", "left"
        )
        return materialize(
            result.select("doc_id", coalesce("n_links", lit(0)).alias("n_links")),
            "link-counts",
        )


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted distinct hashes of a text's ``width``-word shingles.

    A text with fewer words uses all of them as one shingle. Words are split on ASCII whitespace, and only ASCII
    letters are lower-cased.
    """
    token_hashes = hash_tokens(text.lower().split())
    hashes = np.sort(
        hash_ngrams(token_hashes, min(width, len(token_hashes))).view(np.int64)
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]


class _Join:
    """Intermediate tables of the similarity join, each checkpointed to shared storage.

    ``rows``       per input row: doc_id, version (a hash of the text), size, digest and the screened shingles
    ``documents``  per doc_id: version, size and original (the smallest doc_id with the same set; null if empty)
    ``sets``       per original that passes screening: doc_id and shingles
    ``members``    per neighbourhood and member set: doc_id, size and typical (how common its shingles are)
    """

    def __init__(
        self, documents: DataFrame, settings: JaccardSettings, checkpoint: CheckpointFn
    ):
        self.settings, self.save = settings, checkpoint
        self.p, self.q = settings.ratio.as_integer_ratio()
        texts = documents.select(
            col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
        )
        self.rows = checkpoint(self._described(texts))
        self.documents = checkpoint(self._with_originals())
        self.sets = checkpoint(self._whole_sets(texts, checkpoint(self._not_alone())))
        self.members = checkpoint(self._neighbourhoods(checkpoint(self._prefixes())))

    @classmethod
    @contextmanager
    def prepared(
        cls, documents: DataFrame, settings: JaccardSettings
    ) -> Iterator["_Join"]:
        with saved_steps(documents.sparkSession, "jaccard") as checkpoint:
            yield cls(documents, settings, checkpoint)

    def components(self) -> DataFrame:
        """Compute each document's ``component_id``, using two passes to avoid quadratic work on large clusters.

        The first pass joins each block with itself and with the neighbourhood's hub (its most typical set), connecting
        most of a cluster. The second joins the sets outside a neighbourhood's largest component with all its other
        sets.
        """
        hub = max_by("doc_id", struct("typical", "doc_id"))
        layouts = self.members.groupBy("neighbourhood").agg(
            count("*").alias("sets"),
            self._blocks(lit(True)).alias("blocks"),
            hub.alias("hub"),
        )
        members = self.save(
            with_summary(self.members, "neighbourhood", layouts).filter(col("sets") > 1)
        )
        hub_blocks = when(
            col("doc_id") == col("hub"), sequence(lit(0), col("blocks") - 1)
        )
        cells = members.withColumn(
            "cell", explode(hub_blocks.otherwise(array(_assign_block(col("blocks")))))
        )
        star_edges = _compute_star_edges(self.links_in(cells, spanning=True))

        multi_block = self.save(
            _with_component_id(members.filter(col("blocks") > 1), "doc_id", star_edges)
        )
        sizes = multi_block.groupBy("neighbourhood", "component_id").count()
        largest = sizes.groupBy("neighbourhood").agg(
            F.max(struct("count", "component_id")).alias("largest")
        )
        is_open = col("component_id") != col("largest.component_id")
        if multi_block.count():
            flagged = self.save(
                with_summary(multi_block, "neighbourhood", largest).withColumn(
                    "is_open", is_open
                )
            )
            star_edges = _compute_star_edges(
                star_edges.union(
                    self.links_in(self.block_pairs(flagged), spanning=True)
                )
            )
        return _with_component_id(self.documents, "original", star_edges).select(
            "doc_id", "component_id"
        )

    def all_links(self) -> DataFrame:
        """Return all distinct edges between representative documents."""
        cells = self.block_pairs(self.members.withColumn("is_open", lit(True)))
        return self.links_in(cells, spanning=False).distinct()

    def block_pairs(self, members: DataFrame) -> DataFrame:
        """Assign cells so that each set flagged ``is_open`` shares one with every other set in its neighbourhood."""
        is_open = col("is_open")
        n_open = col("open_blocks")
        n_closed = col("closed_blocks")
        layouts = members.groupBy("neighbourhood").agg(
            self._blocks(is_open).alias("open_blocks"),
            self._blocks(~is_open).alias("closed_blocks"),
        )
        block = when(is_open, _assign_block(n_open)).otherwise(
            n_open + _assign_block(n_closed)
        )
        assigned = (
            with_summary(members, "neighbourhood", layouts)
            .filter(n_open > 0)
            .withColumn("block", block)
        )
        partner_blocks = sequence(
            lit(0), when(is_open, n_open + n_closed).otherwise(n_open) - 1
        )
        paired = assigned.withColumn("partner", explode(partner_blocks))
        cell_id = least("block", "partner") * (n_open + n_closed) + greatest(
            "block", "partner"
        )
        return paired.filter(
            (col("block") != col("partner")) | (n_open + n_closed == 1)
        ).withColumn("cell", cell_id)

    def links_in(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Find the edges in each cell with a signature tree.

        If ``spanning``, return only one edge per set, to the smallest doc_id of its component within the cell.
        """
        threshold = self.settings.ratio

        def join_cell(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by("doc_id")
            ids = cell["doc_id"].to_numpy()
            sets = cell["shingles"].combine_chunks()
            sizes = sets.value_lengths().to_numpy().astype(np.int64)
            left, right, overlaps = find_similar_sets(
                sets.flatten().to_numpy(), sizes, threshold
            ).T
            if spanning:
                roots = ids[find_component_roots(len(ids), left, right)]
                return pa.table({"low": roots[roots != ids], "high": ids[roots != ids]})
            endpoints = {
                "low": ids[np.minimum(left, right)],
                "high": ids[np.maximum(left, right)],
            }
            return pa.table(
                endpoints
                | {"similarity": overlaps / (sizes[left] + sizes[right] - overlaps)}
            )

        schema = (
            "low long, high long"
            if spanning
            else "low long, high long, similarity double"
        )
        cell_sets = cells.select("neighbourhood", "cell", "doc_id").join(
            self.sets, "doc_id"
        )
        return cell_sets.groupBy("neighbourhood", "cell").applyInArrow(
            join_cell, schema
        )

    def _described(self, texts: DataFrame) -> DataFrame:
        width = self.settings.width
        sample_fraction = min(1.0, SCREENING_MARGIN * (1 - self.settings.similarity))
        hash_cutoff = min(int((sample_fraction - 0.5) * 2**64), 2**63 - 1)

        def summarise(text: bytes) -> tuple[int, bytes, np.ndarray]:
            shingles = shingle_set(text, width)
            return (
                len(shingles),
                xxh3_128_digest(shingles),
                shingles[: shingles.searchsorted(hash_cutoff)],
            )

        summary = map_to_struct(
            encode_utf8(col("text")),
            summarise,
            "size long, digest binary, screened array<long>",
        )
        return with_struct_fields(texts, summary).drop("text")

    def _with_originals(self) -> DataFrame:
        min_version = F.min(struct("version", "size", "digest")).alias("row")
        documents = (
            self.rows.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(min_version)
            .select("doc_id", "row.*")
        )
        representatives = (
            documents.filter(col("size") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("original"))
        )
        return with_summary(documents, "digest", representatives).drop("digest")

    def _not_alone(self) -> DataFrame:
        """Return the representatives that can still meet the threshold without their known corpus-unique shingles."""
        originals = self.documents.filter(col("doc_id") == col("original"))
        rows = self.rows.join(originals, ["doc_id", "version"], "left_semi")
        postings = rows.select("doc_id", explode("screened").alias("shingle"))
        id_bounds = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
        )
        unique_counts = (
            id_bounds.filter(col("doc_id") == col("last")).groupBy("doc_id").count()
        )
        max_overlap = col("size") - coalesce("count", lit(0))
        return originals.join(unique_counts, "doc_id", "left").filter(
            max_overlap * self.q >= col("size") * self.p
        )

    def _whole_sets(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        width = self.settings.width
        sets = map_to_struct(
            encode_utf8(col("text")),
            lambda text: [shingle_set(text, width)],
            "shingles array<long>",
        )
        join_keys = broadcast_if_small(candidates.select("doc_id", "version"))
        candidate_texts = texts.join(
            join_keys, join_keys.columns, "left_semi"
        ).distinct()
        return with_struct_fields(candidate_texts, sets).select("doc_id", "shingles")

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix: its rarest shared shingles, whose suffix length ``rest`` meets the threshold."""
        sized_sets = self.sets.withColumn("size", size("shingles").cast("long"))
        postings = sized_sets.select(
            "doc_id", "size", explode("shingles").alias("shingle")
        )
        shared = with_summary(
            postings, "shingle", postings.groupBy("shingle").count()
        ).filter(col("count") > 1)
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("count"), "shingle"
        )
        full_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = shared.withColumns(
            {
                "rest": row_number().over(frequency_window).cast("long"),
                "typical": F.sum("count").over(full_window) / col("size"),
            }
        )
        return ranked.filter(col("rest") * self.q >= col("size") * self.p).drop("count")

    def _neighbourhoods(self, prefixes: DataFrame) -> DataFrame:
        """Group sets by the prefix shingles that could be the first they share with a similar set.

        Shingles whose sets have the same smallest doc_id are merged into one neighbourhood, so near duplicates are
        compared in a few cells rather than once per shingle.
        """

        def can_match(other_size: Column) -> Column:
            return (
                col("rest") * (self.p + self.q) >= (col("size") + other_size) * self.p
            )

        index_prefixes = prefixes.filter(can_match(col("size"))).groupBy("shingle")
        shingle_stats = index_prefixes.agg(
            F.min("doc_id").alias("neighbourhood"), F.min("size").alias("smallest")
        )
        is_candidate = (col("size") >= col("smallest")) & can_match(col("smallest"))
        members = with_summary(prefixes, "shingle", shingle_stats).filter(is_candidate)
        return members.select("neighbourhood", "doc_id", "size", "typical").distinct()

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the sets that satisfy ``condition``."""
        n_sets = count_if(condition)
        n_shingles = F.sum(when(condition, col("size")))
        blocks_needed = greatest(
            n_sets / self.settings.block_sets, n_shingles / self.settings.block_shingles
        )
        return least(n_sets, ceil(blocks_needed))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "neighbourhood"), n_blocks)


def _compute_star_edges(edges: DataFrame) -> DataFrame:
    """Return an edge (low, high) from each component's smallest doc_id to each of its other members."""
    non_roots = connected_components(edges.distinct()).filter(
        col("group_id") < col("member")
    )
    return non_roots.select(col("group_id").alias("low"), col("member").alias("high"))


def _with_component_id(
    df: DataFrame, node_col: str, star_edges: DataFrame
) -> DataFrame:
    joined = df.join(star_edges.withColumnRenamed("high", node_col), node_col, "left")
    return joined.withColumn("component_id", coalesce("low", node_col, "doc_id")).drop(
        "low"
    )
