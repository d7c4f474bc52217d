"""Words of many texts at once, as flat arrays.

The text operators work on Arrow batches inside Spark tasks. ``Words`` finds every
word of a batch and gives it a 64-bit hash with a few array operations, so no
Python string is made per word. Texts are read whole, a bounded number of bytes
at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z

#: Bytes that belong to a word: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: Bytes that belong to a word: digits, letters and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        _powers, _inverses = (
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, x)])) for x in (_BASE, _INVERSE)
        )
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield first, last
        first = last


class Words:
    """The words of ``texts``, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text i (a null text has none) and
    ``hashes`` their 64-bit hashes; A-Z count as a-z.
    """

    def __init__(self, texts: pa.Array, letters: np.ndarray = NOT_SPACE) -> None:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        self.data = data
        inside = letters[data]
        edges = np.ones(len(data) + 1, bool)
        np.not_equal(inside[1:], inside[:-1], out=edges[1:-1])
        edges[offsets] = True  # a word never runs from one text into the next
        self.starts = np.flatnonzero(edges[:-1] & inside)
        self.ends = np.flatnonzero(edges[1:] & inside) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=self._sums[1:])
        self.hashes = self.span_hashes(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def text(self, word: int) -> str:
        """The word itself, with A-Z as a-z."""
        return self.data[self.starts[word] : self.ends[word]].tobytes().lower().decode()

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``length`` words within one text, and the first word of each."""
        first = np.arange(max(0, len(self) - length + 1))
        first = first[first + length <= np.repeat(self.bounds[1:], self.counts)[: len(first)]]
        return run_hashes(self.hashes, first, length), first

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """One position of every distinct word, and each word's index among them."""
        _, where, which = np.unique(self.hashes, return_index=True, return_inverse=True)
        return where, which

    def subwords(self, words: np.ndarray, sizes: tuple[int, ...], affixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
        """Hashed features of the given words, and the index of the word each belongs to:
        the word itself, its byte n-grams of the given sizes, and its first and last bytes."""
        starts, ends = self.starts[words], self.ends[words]
        found, owners = [self.hashes[words]], [np.arange(len(words))]
        for n in sizes:
            many = np.maximum(ends - starts - n + 1, 0)
            at = ranges(starts, many)
            found.append(self.span_hashes(at, at + n) + np.uint64(n))
            owners.append(np.repeat(np.arange(len(words)), many))
        for n in affixes:
            long = np.flatnonzero(ends - starts >= n)
            found += [self.span_hashes(starts[long], starts[long] + n) ^ np.uint64(0xA0 + n), self.span_hashes(ends[long] - n, ends[long]) ^ np.uint64(0xF0 + n)]
            owners += [long, long]
        return np.concatenate(found), np.concatenate(owners)


def run_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``length`` word hashes from each given position on."""
    total = np.full(len(first), length, np.uint64)
    for i in range(length):
        total = total * _BASE + hashes[first + i]
    return mix(total)
