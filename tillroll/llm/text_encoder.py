"""Batch encoding with the tokenizers library, deduplicating words to avoid redundant tokenizer calls."""

import string
from array import array
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class TextEncoder:
    """Encodes a batch of texts as packed token ids matching the library's output, appending an end id to each.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of its words, so each
    distinct word in a batch is encoded once. Runs of Latin letters that the pre-tokenizer does not split go directly to
    the model, which takes a quarter of the time. Both behaviours are detected by probing the tokenizer; without the
    first, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(end_id, *self.tokenizer.get_vocab().values()) + 1
        self.typecode = "H" if self.n_ids <= 1 << 16 else "I"
        self.end = array(self.typecode, [end_id]).tobytes()

        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " a b\tc\nd\x0be\x0cf\r\n1 2  . ! g "
        self.by_word = self._pieces(probe) == probe.split() and all(
            token.split() == [token] for token in added_tokens
        )
        # Trailing punctuation is encoded separately from the letters, except for apostrophes, which may attach to them.
        marks = (
            mark
            for mark in string.punctuation
            if mark != "'" and self._pieces(f"x{mark}") == ["x", mark]
        )
        self.closing_marks = "".join(marks)
        has_alpha_added_token = any(
            token.rstrip(string.punctuation).isalpha() for token in added_tokens
        )
        letter_pieces = {
            letter: self._pieces(f"x{letter}x")
            for letter in LATIN_LETTERS
            if not has_alpha_added_token
        }
        self.spellings = {
            ord(letter): pieces[0][1:-1]
            for letter, pieces in letter_pieces.items()
            if len(pieces) == 1
        }
        self.folds_case = (
            string.ascii_letters.translate(self.spellings) == 2 * string.ascii_lowercase
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each string as a binary value of packed token ids. The input must not contain nulls."""
        if not self.by_word:
            return _concat_binary(self._ask_tokenizer(texts), self.end)
        words = pc.ascii_split_whitespace(texts)
        ids = pa.ListArray.from_arrays(
            words.offsets, _apply_to_distinct(words.flatten(), self._encode_words)
        )
        return _concat_binary(pc.binary_join(ids, b""), self.end)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        stems = pc.ascii_rtrim(words, self.closing_marks)
        suffixes = pc.utf8_ltrim(words, "".join(map(chr, self.spellings)))
        use_fast_path = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        letter_runs = pc.if_else(
            use_fast_path, pc.ascii_lower(stems) if self.folds_case else stems, ""
        )
        remainders = pc.if_else(use_fast_path, suffixes, words)
        return _concat_binary(
            _apply_to_distinct(letter_runs, self._ask_model),
            _apply_to_distinct(remainders, self._ask_tokenizer),
        )

    def _ask_model(self, runs: pa.Array) -> pa.Array:
        tokenize = self.tokenizer.model.tokenize
        return self._packed(
            [token.id for token in tokenize(run.translate(self.spellings))]
            for run in _to_list(runs)
        )

    def _ask_tokenizer(self, texts: pa.Array) -> pa.Array:
        return self._packed(
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in _to_list(texts)
        )

    def _packed(self, id_lists: Iterable[list[int]]) -> pa.Array:
        return pa.array(
            [array(self.typecode, ids).tobytes() for ids in id_lists], pa.binary()
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text``, returning the pieces that the tokenizer's model would receive."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalised = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalised)]
            if pre_tokenizer
            else [normalised]
        )


def _apply_to_distinct(
    values: pa.Array, function: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return ``function(values)``, evaluating each distinct value only once."""
    encoded = values.dictionary_encode()
    return function(encoded.dictionary).take(encoded.indices)


def _concat_binary(first: pa.Array, second: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(first, second, b"")


def _to_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()
