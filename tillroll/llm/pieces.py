"""SentencePiece encoding with byte offsets from each piece into the original text.

Text is normalised here so that the alignment can be recorded. The sentencepiece library tokenizes the normalised text
with its own normalisation disabled, and the pieces are mapped back through the alignment. No shuffle is required.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from tillroll.llm.columns import encode_utf8, with_struct_fields
from tillroll.llm.normalisation import Normaliser
from tillroll.llm.workers import map_to_struct

# Protobuf field numbers in a model file, for the model, piece, trainer and normaliser messages respectively.
PIECES, TRAINER, NORMALISER, SELF_TEST = 1, 2, 3, 4
PIECE_TEXT, PIECE_TYPE = 1, 3
SPACE_AS_SUFFIX = 24
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES = 2, 3, 4
USER_DEFINED_TYPE = 4
# Appending this normaliser spec to a model disables its character map, dummy prefix and whitespace removal.
NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


def encode(
    documents: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Add ``ids`` (the SentencePiece ids of the full ``text``, followed by the EOS id) and ``offsets``.

    Piece i spans the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]`` of the original text. The EOS id, a
    standalone dummy prefix and all but the last byte piece of a character have empty spans. With ``round_trip``,
    the ``decoded`` column that ``decode`` would produce is added in the same pass.

    Null text is treated as empty and yields only the EOS id. Rows are not deduplicated. Other columns are preserved
    unless their names collide with the output columns.
    """
    model = SentencePieceModel(model_path)
    encode_fn, extra_fields = (
        (model.round_trip, ", decoded string") if round_trip else (model.encode, "")
    )
    schema = f"ids array<int>, offsets array<int>{extra_fields}"
    return with_struct_fields(
        documents, map_to_struct(encode_utf8(col("text")), encode_fn, schema)
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null ids are skipped, and a null array yields an empty string."""
    model = SentencePieceModel(model_path)
    ids = array_compact(coalesce("ids", array()))
    return with_struct_fields(
        encoded,
        map_to_struct(ids, lambda values: [model.decode(values)], "decoded string"),
    )


class SentencePieceModel:
    """A BPE or unigram model, loaded on the driver and serialised with the tasks."""

    def __init__(self, path: str):
        model_bytes = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(model_bytes))
        self.normalise = _build_normaliser(fields)
        self.library = SentencePieceProcessor(model_proto=model_bytes)
        without_self_test = b"".join(
            raw for number, _, raw in fields if number != SELF_TEST
        )
        self.splitter = SentencePieceProcessor(
            model_proto=without_self_test + NO_NORMALISATION
        )

        ids = list(range(self.library.vocab_size()))
        pieces = list(
            zip(self.library.id_to_piece(ids), self.library.is_byte(ids), strict=True)
        )
        self.widths = np.array(
            [1 if is_byte else len(piece) for piece, is_byte in pieces]
        )
        self.continues_character = np.array(
            [is_byte and int(piece[1:-1], 16) >> 6 == 2 for piece, is_byte in pieces]
        )
        self.end_id, self.unknown_id = self.library.eos_id(), self.library.unk_id()

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        normalised, source_offsets = self.normalise(text)
        ids = self.splitter.encode_as_numpy(normalised)
        widths = self.widths[ids]
        widths[:-1][self.continues_character[ids[1:]]] = 0
        if self.unknown_id in ids:
            widths = np.array(
                [len(piece) for piece in self.splitter.encode_as_pieces(normalised)]
            )
        offsets = source_offsets[np.cumsum(np.concatenate(([0], widths, [0])))]
        return np.append(ids, np.int32(self.end_id)), offsets.astype(np.int32)

    def decode(self, ids: np.ndarray | list[int]) -> str:
        return self.library.decode(ids) if len(ids) else ""

    def round_trip(self, text: bytes) -> tuple[np.ndarray, np.ndarray, str]:
        ids, offsets = self.encode(text)
        return ids, offsets, self.decode(ids)


def _build_normaliser(fields: list[tuple[int, int | bytes, bytes]]) -> Normaliser:
    def parse_messages(field_number: int) -> list[dict]:
        return [
            {key: value for key, value, _ in _iter_protobuf_fields(payload)}
            for number, payload, _ in fields
            if number == field_number
        ]

    trainer_spec, normaliser_spec = (
        [{}, *parse_messages(number)][-1] for number in (TRAINER, NORMALISER)
    )
    return Normaliser(
        compiled_map=normaliser_spec.get(CHARACTER_MAP, b""),
        verbatim=[
            piece[PIECE_TEXT]
            for piece in parse_messages(PIECES)
            if piece.get(PIECE_TYPE) == USER_DEFINED_TYPE
        ],
        squeeze=bool(normaliser_spec.get(REMOVE_EXTRA_SPACES, True)),
        add_space=bool(normaliser_spec.get(ADD_DUMMY_PREFIX, True)),
        space_last=bool(trainer_spec.get(SPACE_AS_SUFFIX, False)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw bytes of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        start = position
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, position = message[position : position + length], position + length
        yield field_number, value, message[start:position]
