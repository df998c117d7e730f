"""Read and write token ids as compact binary files for model training.

Ids are replaced by their corpus-wide frequency rank, so that the most frequent take one byte (see ``varints``).
A token directory contains:

``ranks/``    Parquet: ``rank``, ``token_id`` and ``occurrences``. Written last, it marks the directory as complete.
``records/``  binary files whose names sort in doc_id order, with one record per document: a ``HEADER_FORMAT`` header,
              the control bytes, the data bytes and the byte 0x0A. Spark's text writer commits them, so they end in
              ``.txt``, work on every file system, and never contain the output of a failed task.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lpad,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.columns import encode_utf8, with_struct_fields
from tillroll.llm.ordering import compute_balanced_ranges, with_preceding_weight
from tillroll.llm.steps import saved_steps
from tillroll.llm.text_encoder import TextEncoder
from tillroll.llm.varints import control_size, pack, unpack
from tillroll.llm.workers import CHUNK_BYTES, map_to_struct, tally

# Big-endian: doc_id presence flag, doc_id, start offset in tokens, token count and data size in bytes.
HEADER_FORMAT = ">?qqII"
RECORD_END = b"\n"
RANKS_SCHEMA = "rank long, token_id long, occurrences long"


def write(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 23,
) -> None:
    """Tokenize each row's full ``text`` without special tokens, append ``end_id`` and write a new token directory.

    Texts are tokenized once, and only the encoded records are shuffled. A null text is treated as empty. A null doc_id
    sorts first, and rows with duplicate ids are all written, ordered by their content. Other columns are ignored.
    """
    spark = documents.sparkSession
    encoder = TextEncoder(tokenizer_path, end_id)
    dtype, n_ids = encoder.typecode, encoder.n_ids

    @arrow_udf("binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts.cast(pa.string()))

    with saved_steps(spark, "tokens") as checkpoint:
        tokenized = documents.select(
            "doc_id", tokenize(encode_utf8(col("text"))).alias("ids")
        )
        tokens = checkpoint(
            tokenized.withColumn(
                "n_tokens", expr(f"length(ids) div {len(encoder.end)}")
            )
        )
        occurrences = tally(
            tokens, col("ids"), lambda ids: np.frombuffer(ids, dtype), n_ids
        )
        rank_to_id = np.argsort(-occurrences, kind="stable")
        id_to_rank = np.argsort(rank_to_id).astype(np.uint32)

        def encode_ids(ids: bytes) -> tuple[bytes, bytes]:
            return pack(id_to_rank.take(np.frombuffer(ids, dtype)))

        encoded = with_struct_fields(
            tokens, map_to_struct(col("ids"), encode_ids, "control binary, data binary")
        ).drop("ids")
        sort_cols = [col("doc_id"), col("control"), col("data")]
        weight = col("n_tokens")
        file_ranges = compute_balanced_ranges(
            tokens, sort_cols[0], weight, int(occurrences.sum()) // tokens_per_file + 1
        )
        records = with_preceding_weight(
            encoded, "start", file_ranges, sort_cols, weight
        ).select(_encode_record().cast("string"))
        records.write.text(
            f"{path}/records", compression="none", lineSep=RECORD_END.decode()
        )

    ranks = pa.table(
        {
            "rank": np.arange(n_ids),
            "token_id": rank_to_id,
            "occurrences": occurrences[rank_to_id],
        }
    )
    spark.createDataFrame(ranks).write.parquet(f"{path}/ranks")


def read(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a token directory into one row per document.

    The columns are ``doc_id``, ``start`` (the number of preceding tokens), ``n_tokens``, ``ids_crc32`` (over the
    decoded ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``. Truncated files raise an error.
    """
    ranks = (
        spark.read.schema(RANKS_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy().astype("<i4")
    schema = StructType.fromDDL(
        "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    )
    schema = schema if with_ids else schema[:-1]
    arrow_schema = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for doc_id, start, ids in decode_records(
                memoryview(content.as_buffer()).cast("B"), rank_to_id
            ):
                rows.append(
                    dict(
                        doc_id=doc_id,
                        start=start,
                        n_tokens=len(ids),
                        ids_crc32=zlib.crc32(ids),
                        ids=ids,
                    )
                )
                buffered_bytes += ids.nbytes
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(f"{path}/records")
        .select("content")
        .mapInArrow(decode, schema)
    )


def decode_records(
    content: bytes | memoryview, rank_to_id: np.ndarray
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Yield the doc_id, start offset and token ids of each record in a file. A trainer can call this without Spark."""
    offset = 0
    while offset < len(content):
        has_id, doc_id, start, n_tokens, data_size = struct.unpack_from(
            HEADER_FORMAT, content, offset
        )
        control_offset = offset + struct.calcsize(HEADER_FORMAT)
        data_offset = control_offset + control_size(n_tokens)
        end = data_offset + data_size
        if content[end : end + 1] != RECORD_END:
            raise ValueError(f"the token record at byte {offset} is incomplete")
        ranks = unpack(
            content[control_offset:data_offset], content[data_offset:end], n_tokens
        )
        yield doc_id if has_id else None, start, rank_to_id.take(ranks)
        offset = end + 1


def _encode_record() -> Column:
    def to_big_endian(value: Column, n_bytes: int) -> Column:
        return unhex(lpad(F.hex(value.cast("long")), 2 * n_bytes, "0"))

    return concat(
        to_big_endian(col("doc_id").isNotNull(), 1),
        to_big_endian(coalesce("doc_id", lit(0)), 8),
        to_big_endian(col("start"), 8),
        to_big_endian(col("n_tokens"), 4),
        to_big_endian(length("data"), 4),
        "control",
        "data",
    )
