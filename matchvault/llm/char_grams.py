"""Vectorized character n-gram hashing for a batch of texts within a task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self
from unicodedata import category

import numpy as np

from matchvault.llm.words import GOLDEN_GAMMA, mix64, sizes_to_offsets

_SPACE = ord(" ")
# Maximum number of n-grams hashed per batch, regardless of text length.
_WINDOW = 2**15


class NormalizedTexts(NamedTuple):
    """A batch of lowercased texts with a single space before, between and after words.

    A word is a sequence of letters and combining marks. ``symbols`` holds the code points, and
    ``owners`` holds the index of the text that each one belongs to.
    """

    symbols: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        """Normalize each text in full, keeping only its words."""
        code_points = np.frombuffer(
            f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32
        )
        starts = sizes_to_offsets([len(text) + 2 for text in texts])[:-1]
        char_map = np.zeros(int(code_points.max()) + 1, np.uint32)
        char_map[code_points] = True
        distinct_codes = np.flatnonzero(char_map)
        char_map[distinct_codes] = [
            _normalize_char(chr(code)) for code in distinct_codes
        ]

        symbols = char_map[code_points]
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[starts] = True
        sizes = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        return cls(
            symbols[keep_mask], np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        )

    def grams(self, orders: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text indices and 64-bit hashes for n-grams of the given orders."""
        max_order = max(orders)
        for start in range(0, len(self.symbols), _WINDOW):
            window = slice(start, start + _WINDOW + max_order - 1)
            symbols = self.symbols[window].astype(np.uint64)
            text_ids = self.owners[window]
            rolling_hashes = np.zeros(min(len(symbols), _WINDOW), np.uint64)
            for order in range(1, max_order + 1):
                last_chars = symbols[order - 1 :][:_WINDOW]
                rolling_hashes = (
                    rolling_hashes[: len(last_chars)] + last_chars
                ) * GOLDEN_GAMMA
                if order in orders:
                    start_text_ids = text_ids[: len(last_chars)]
                    is_valid = start_text_ids == text_ids[order - 1 :][:_WINDOW]
                    is_valid &= (last_chars != _SPACE) | (order > 1)
                    yield start_text_ids[is_valid], mix64(rolling_hashes[is_valid])


def _normalize_char(character: str) -> int:
    return ord(character.lower()[0]) if category(character)[0] in "LM" else _SPACE
