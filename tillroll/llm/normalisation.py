"""SentencePiece text normalisation that tracks the source offset of each normalised character."""

import re
from collections.abc import Sequence

import numpy as np

SPACE_MARK = "▁"


class PrecompiledCharsMap:
    """A model's compiled normalisation rules: a double-array trie over UTF-8 bytes, then the replacement strings."""

    def __init__(self, compiled_map: bytes):
        trie_size = int.from_bytes(compiled_map[:4], "little")
        units = np.frombuffer(compiled_map, "<u4", trie_size // 4, 4).astype(np.int64)
        self.labels = units & 0x800000FF
        self.children = (units >> 10) << ((units & 0x200) >> 6)
        self.ends_rule = units & 0x100 != 0
        self.values = units & 0x7FFFFFFF
        self.replacements = compiled_map[4 + trie_size :]

    def longest_rules(
        self, text: bytes, starts: np.ndarray
    ) -> dict[int, tuple[int, str]]:
        """Map each start offset with a matching rule to the end offset and replacement of its longest match.

        The trie traversal is vectorised over all start offsets, advancing one byte at a time.
        """
        data = np.frombuffer(text + b"\0", np.uint8)
        nodes = np.full(len(starts), self.children[0])
        matches, depth = {}, 0
        while len(starts):
            byte = data[starts + depth]
            nodes = nodes ^ byte
            has_transition = (self.labels[nodes] == byte) & (byte != 0)
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self.ends_rule[nodes]
            nodes = nodes ^ self.children[nodes]
            for start, pos in zip(
                starts[is_terminal].tolist(),
                self.values[nodes[is_terminal]].tolist(),
                strict=True,
            ):
                matches[start] = (
                    start + depth,
                    self.replacements[pos : self.replacements.index(0, pos)].decode(),
                )
        return matches


class Normaliser:
    """Applies the character map and normalises whitespace. ``verbatim`` symbols are exempt from the map."""

    def __init__(
        self,
        compiled_map: bytes,
        verbatim: Sequence[bytes],
        squeeze: bool,
        add_space: bool,
        space_last: bool,
    ):
        self.character_map = PrecompiledCharsMap(compiled_map) if compiled_map else None
        verbatim_pattern = b"|".join(
            map(re.escape, sorted(verbatim, key=len, reverse=True))
        )
        self.verbatim = re.compile(b"(?=(%s))" % verbatim_pattern) if verbatim else None
        self.squeeze = squeeze
        self.add_space = add_space
        self.space_last = space_last

    def __call__(self, text: bytes) -> tuple[str, np.ndarray]:
        """Return the normalised text and the source byte offset of each character, plus the end offset."""
        normalised, segment_starts, lengths = self._rewrite(text)
        offsets = np.append(np.repeat(segment_starts, lengths), len(text))
        n_leading = 0
        while (
            self.squeeze
            and n_leading < len(lengths)
            and lengths[n_leading] == 1
            and normalised[n_leading] == " "
        ):
            n_leading += 1
        if n_leading == len(lengths):
            return "", offsets[-1:]
        if self.squeeze:
            normalised, offsets = _collapse_spaces(normalised, offsets)
        if self.add_space and not self.space_last:
            normalised = " " + normalised
            offsets = np.append(segment_starts[n_leading], offsets)
        if self.squeeze:
            normalised = normalised.rstrip(" " + SPACE_MARK)
            offsets = offsets[: len(normalised) + 1]
        if self.add_space and self.space_last:
            normalised = normalised + " "
            offsets = np.append(offsets, offsets[-1])
        return normalised, offsets

    def _rewrite(self, text: bytes) -> tuple[str, np.ndarray, np.ndarray]:
        """Rewrite the text in segments, each the longest rule match or, if none matches, a single character.

        Returns the rewritten text, each segment's source byte offset, and each segment's output length in characters.
        """
        starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        lengths = np.ones(len(starts), np.intp)
        matches = (
            self.character_map.longest_rules(text, starts) if self.character_map else {}
        )
        if self.verbatim:
            matches |= {
                match.start(): (match.end(1), match[1].decode())
                for match in self.verbatim.finditer(text)
            }
        if not matches:
            return text.decode(), starts, lengths
        is_segment_start = np.ones(len(starts), bool)
        parts, consumed = [], 0
        for start, (end, replacement) in sorted(matches.items()):
            if start >= consumed:
                start_char, end_char = np.searchsorted(starts, (start, end))
                lengths[start_char], is_segment_start[start_char + 1 : end_char] = (
                    len(replacement),
                    False,
                )
                parts += text[consumed:start].decode(), replacement
                consumed = end
        return (
            "".join(parts) + text[consumed:].decode(),
            starts[is_segment_start],
            lengths[is_segment_start],
        )


def _collapse_spaces(text: str, offsets: np.ndarray) -> tuple[str, np.ndarray]:
    """Drop leading spaces and collapse each remaining run to the spaces produced by its first segment."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_space = code_points == ord(" ")
    is_run_start = is_space & ~np.append(True, is_space)[:-1]
    run_offsets = np.maximum.accumulate(np.where(is_run_start, offsets[:-1], -1))
    keep_mask = ~is_space | (offsets[:-1] == run_offsets)
    return (
        code_points[keep_mask].tobytes().decode("utf-32-le"),
        offsets[np.append(keep_mask, True)],
    )
