import hashlib
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_multiset, make_df, collect_list, get_physical_plan
from tillroll.llm import pieces, queries
from tillroll.sources.datasets import load

CHARACTERS = [
    *"ab eE  \n\t\x01▁\u00a0\u3000\u0301\u0308ﬁ①㍿ｶﾞ¨…😀\U00020000",
    "<sep>",
    "ﬁn",
    "\u1112\u1161\u11ab",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


def generate_random_texts() -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(CHARACTERS, k=rng.randint(0, 12))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[1:-1]


@pytest.mark.parametrize(
    ("rules", "squeeze", "add_space", "space_last", "byte_fallback"),
    [
        (None, False, True, False, True),
        ("nmt_nfkc", True, True, False, True),
        ("nmt_nfkc_cf", True, False, False, False),
        ("nfkc", False, True, True, True),
        ("nmt_nfkc", True, True, True, False),
    ],
)
def test_ids_and_spans_match_sentencepiece(
    model_path, tmp_path, rules, squeeze, add_space, space_last, byte_fallback
):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model_proto = model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    normalizer_spec = model_proto.normalizer_spec
    if rules:
        serialized_spec = SentencePieceNormalizer(
            rule_name=rules
        ).serialized_normalizer_spec()
        normalizer_spec.precompiled_charsmap = model_pb2.NormalizerSpec.FromString(
            serialized_spec
        ).precompiled_charsmap
        for symbol in ("<sep>", "ﬁn"):
            model_proto.pieces.add(piece=symbol, type="USER_DEFINED")
    normalizer_spec.remove_extra_whitespaces, normalizer_spec.add_dummy_prefix = (
        squeeze,
        add_space,
    )
    (
        model_proto.trainer_spec.treat_whitespace_as_suffix,
        model_proto.trainer_spec.byte_fallback,
    ) = (space_last, byte_fallback)
    if not byte_fallback:
        del model_proto.pieces[3:259]
    (tmp_path / "variant.model").write_bytes(model_proto.SerializeToString())

    model = pieces.SentencePieceModel(str(tmp_path / "variant.model"))
    for text in generate_random_texts():
        ids, offsets = (values.tolist() for values in model.encode(text.encode()))
        expected = [
            (piece.id, piece.begin, piece.end)
            for piece in model.library.encode_as_proto(text).pieces
        ]
        assert (
            list(zip(ids[:-1], offsets, offsets[1:], strict=False)) == expected
        ), repr(text)
        assert ids[-1] == 2 and offsets[-1] == offsets[-2]


def test_spans_cover_text_and_decoding_round_trips(spark, model_path):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids offsets decoded"
    )
    decoded_df = pieces.decode(pieces.encode(df.union(df), model_path), model_path)
    assert decoded_df.columns == df.columns
    rows = decoded_df.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        text = row.text or ""
        assert len(row.offsets) == len(row.ids) + 1 and row.offsets == sorted(
            row.offsets
        )
        assert (row.offsets[0], row.offsets[-1]) == (0, len(text.encode()))
        assert row.decoded == text.replace("▁", " ")


def test_decode_treats_null_ids_as_empty(spark, model_path):
    df = make_df(spark, "ids array<int>", [[None], [[]], [[None, 264]]])
    assert collect_list(pieces.decode(df, model_path), "decoded") == ["", "", "a"]


def test_invalid_utf8_is_replaced(spark, model_path):
    # The input is deliberately invalid UTF-8.
    df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert collect_list(pieces.encode(df, model_path, round_trip=True), "decoded") == [
        "a\ufffdb"
    ]


def test_digests_match_sentencepiece_without_shuffle(
    spark, samples, model_path, capsys
):
    data_dir = str(samples / "sf0.001")
    processor = SentencePieceProcessor(model_file=model_path)
    expected = []
    for doc_id, text in collect_list(
        load(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = processor.encode(text or "", add_eos=True)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), processor.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    digests_df = queries.piece_digests(spark, data_dir)
    assert collect_multiset(
        digests_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == collect_multiset(expected)
    assert "Exchange" not in get_physical_plan(digests_df, capsys)
