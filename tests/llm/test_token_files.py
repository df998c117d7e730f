import itertools
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df, collect_list
from tillroll.llm import queries, token_files, varints
from tillroll.llm.text_encoder import LATIN_LETTERS, TextEncoder
from tillroll.sources.datasets import load


def test_control_bytes_encode_value_lengths():
    control, data = varints.pack(np.array([1, 256, 65_536, 2**32 - 1, 255]))
    assert (control, data.hex()) == (
        bytes([0b11_10_01_00, 0]),
        "010001000001ffffffffff",
    )


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varint_round_trip(numbers):
    assert (
        varints.unpack(*varints.pack(np.array(numbers)), len(numbers)).tolist()
        == numbers
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_reference_tokenizer_in_order(spark, tmp_path, name, by_word):
    path = tmp_path / "tokens"
    tokenizer_path = queries.get_tokenizer_path(name)
    assert TextEncoder(tokenizer_path, 2).by_word == by_word
    texts = EDGE_CASE_TEXTS + [generate_text(200, seed) for seed in range(60)]
    rows = [
        (None, "no id"),
        (-(2**62), "first"),
        *enumerate(texts),
        (500, "twice"),
        (500, "twice"),
    ]
    unsorted_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows[::-1]),
        "ids start data n_tokens",
    )
    token_files.write(
        unsorted_df.repartition(5),
        str(path),
        tokenizer_path,
        end_id=2,
        tokens_per_file=5000,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    expected = list(
        zip(
            [row[0] for row in rows],
            itertools.accumulate(map(len, ids), initial=0),
            ids,
            strict=False,
        )
    )
    assert (
        collect_list(
            token_files.read(spark, str(path)).orderBy("start"),
            "doc_id",
            "start",
            "ids",
        )
        == expected
    )

    ranks = pq.read_table(path / "ranks").sort_by("rank")
    token_counts = [count for _, count in Counter(itertools.chain(*ids)).most_common()]
    assert ranks["occurrences"].to_pylist()[: len(token_counts)] == token_counts
    contents = [file.read_bytes() for file in sorted((path / "records").glob("part-*"))]
    records = token_files.decode_records(
        b"".join(contents), ranks["token_id"].to_numpy()
    )
    assert (
        len(contents) > 3
        and [
            (doc_id, start, token_ids.tolist()) for doc_id, start, token_ids in records
        ]
        == expected
    )
    assert sum(map(len, contents)) < 2 * sum(token_counts)
    with pytest.raises(ValueError, match="incomplete"):
        list(token_files.decode_records(contents[0][:-2], ranks["token_id"].to_numpy()))


def test_per_word_encoding_matches_full_text_encoding():
    path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    rng = random.Random(1)
    encoder = TextEncoder(path, 2)
    tokenizer = Tokenizer.from_file(path)
    alphabets = (
        LATIN_LETTERS,
        "abc ",
        [*string.punctuation, *" \t\n\xa0\u0301Σ7", "'s", "'ll", "<|endoftext|>"],
    )
    texts = [
        "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 9)))
        for _ in range(5000)
    ]
    for text, ids in zip(
        texts, encoder.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        expected = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(ids, encoder.typecode).tolist() == expected, text


def test_token_file_index_matches_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.001")
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected, start = [], 0
    for doc_id, text in sorted(
        collect_list(load(spark, data_dir, "documents"), "doc_id", "text")
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(collect_list(queries.token_file_index(spark, data_dir))) == expected
