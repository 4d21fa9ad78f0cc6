"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Which UTF-8 bytes belong to a word: all but ASCII white space, or only letters and digits.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# The constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20, max_rows: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """The rows regrouped into batches of about ``max_bytes`` of ``text``. No text is cut."""
    held, held_bytes, held_rows = [], 0, 0
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        row, passed = 0, 0
        while row < len(batch):
            filled = int(np.searchsorted(ends, passed + max_bytes - held_bytes)) + 1
            stop = min(filled, row + max_rows - held_rows, len(batch))
            held.append(batch[row:stop])
            held_bytes = held_bytes + ends[stop - 1] - passed
            held_rows = held_rows + stop - row
            row, passed = stop, ends[stop - 1]
            if held_bytes >= max_bytes or held_rows >= max_rows:
                yield held[0] if len(held) == 1 else pa.concat_batches(held)
                held, held_bytes, held_rows = [], 0, 0
    if held:
        yield pa.concat_batches(held)


def flatten_strings(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Strings laid end to end, a null as empty, and the offsets at which they start and end."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The parts of ``data`` between consecutive offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_parts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive parts of these sizes: its part, and its index in the part."""
    part = np.repeat(np.arange(len(sizes)), sizes)
    return part, np.arange(len(part)) - sizes_to_offsets(sizes)[part]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before. The first does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the size of each run, given whether each item begins one."""
    firsts = np.flatnonzero(begins)
    return firsts, np.diff(firsts, append=len(begins))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


class TokenizedTexts(NamedTuple):
    """Words as byte ranges of ``data``. Text ``i`` has those from ``bounds[i]`` to the next."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_TABLE) -> Self:
        """The longest runs of ``word_bytes`` in each text."""
        data, offsets = flatten_strings(texts)
        inside = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", bool)
        goes_on = inside[:-1] & inside[1:]
        goes_on[offsets] = False
        starts = np.flatnonzero(inside[1:] ^ goes_on)
        ends = np.flatnonzero(inside[:-1] ^ goes_on)
        return cls(data, starts, ends - starts, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``max_bytes``, eight bytes at a time."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        eights = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hashed(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            value = eights[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            return mix64(value + left.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hashed(self.starts, lengths)
        word, index = enumerate_parts((lengths - 1) >> 3)
        passed = 8 * (index + 1)
        np.add.at(
            hashes, word, hashed(self.starts[word] + passed, lengths[word] - passed)
        )
        return hashes

    def joined(self, kept: np.ndarray | None = None) -> pa.Array:
        """Each text's words, or only the ``kept`` ones, with one space between them."""
        chosen = np.arange(len(self.starts)) if kept is None else np.flatnonzero(kept)
        edges = np.column_stack([self.starts, self.starts + self.lengths]).ravel()
        words = split_at_offsets(self.data, np.append(edges, len(self.data))).take(
            2 * chosen
        )
        texts = pa.LargeListArray.from_arrays(
            np.searchsorted(chosen, self.bounds), words
        )
        return pc.binary_join(texts, pa.scalar(b" ", pa.large_binary()))


class PhraseHasher:
    """Hashes any runs of consecutive words in constant time each, by a rolling polynomial."""

    def __init__(self, words: TokenizedTexts):
        hashes = words.hashes()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), GOLDEN_GAMMA).cumprod(), out=self._sums[1:]
        )
        self._inverse_powers = np.full(len(hashes) + 1, _GOLDEN_GAMMA_INVERSE).cumprod()

    def between(
        self, firsts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """The hash of the words from each first index up to, and without, each end."""
        return mix64(
            (self._sums[ends] - self._sums[firsts]) * self._inverse_powers[firsts]
        )

    def sliding(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from every index on, also across the ends of texts."""
        return self.between(slice(None, -size), slice(size, None))
