"""Vectorized pre-tokenization for byte-level BPE: split batches of texts into words using array operations."""

import sys

import numpy as np
import pyarrow as pa
import regex

# The pre-tokenization pattern for the published byte-level rank files. WordSplitter reproduces its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)
_CHARACTERS_PER_BATCH = 1 << 19


class WordSplitter:
    """Pre-tokenizer backed by a lookup table from code point to character class."""

    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        all_characters = (
            np.arange(len(self._kinds), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_WHITE_SPACE, r"\s+"),
        ):
            for match in regex.finditer(pattern, all_characters):
                self._kinds[match.start() : match.end()] = char_class

    def split(self, texts: list[str]) -> pa.ListArray:
        """Split each text into a list of words. Large batches are halved until their arrays fit in the CPU cache."""
        if len(texts) > 1 and sum(map(len, texts)) > _CHARACTERS_PER_BATCH:
            return pa.concat_arrays(
                [
                    self.split(texts[: len(texts) // 2]),
                    self.split(texts[len(texts) // 2 :]),
                ]
            )
        joined = "".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        word_starts = self._word_starts(
            np.frombuffer(f"{joined} ".encode("utf-32-le"), np.uint32), text_starts
        )
        utf8_bytes = f"{joined} ".encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80
        ).astype(np.int32)
        buffers = pa.py_buffer(byte_offsets[word_starts]), pa.py_buffer(utf8_bytes)
        words = pa.StringArray.from_buffers(len(word_starts) - 1, *buffers)
        return pa.ListArray.from_arrays(word_starts.searchsorted(text_starts), words)

    def _word_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return the start offset of each word. The final code point is a sentinel that terminates the last word."""
        char_classes = self._kinds.take(code_points)
        continues_text = np.ones(len(code_points), bool)
        continues_text[text_starts] = False
        is_start = ~continues_text
        is_start[1:] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of each non-trailing whitespace run. If it is a space, it starts the next word.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _WHITE_SPACE) & is_start[1:] & continues_text[1:]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & continues_text[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return np.flatnonzero(is_start)
