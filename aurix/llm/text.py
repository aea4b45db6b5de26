"""Words of a text, and 64-bit hashes of words and word windows.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return: exactly what ``bytes.split()`` yields on UTF-8.
"""

import re

import numpy as np
import pyarrow as pa

_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


class WordHasher:
    """Hashes the words of a text without making an object for each.

    A word's hash is a polynomial in its bytes, read off running sums over the text, so
    equal words have equal hashes wherever they stand.  Long texts go through in pieces
    that end at white space.
    """

    PIECE = 1 << 16

    def __init__(self):
        self._values = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._space = np.zeros(256, bool)
        self._space[[32, *range(9, 14)]] = True
        self._end = re.compile(rb"[ \t-\r]")
        self._grow(self.PIECE)

    def _grow(self, n: int) -> None:
        self._powers, self._inverses = (np.cumprod(np.full(n, x, np.uint64)) for x in (_STEP, pow(_STEP, -1, 1 << 64)))

    def __call__(self, text: bytes) -> np.ndarray:
        parts, at = [], 0
        while at < len(text):
            end = len(text)
            if end - at > self.PIECE and (found := self._end.search(text, at + self.PIECE - 1)):
                end = found.end()
            parts.append(self._piece(np.frombuffer(text, np.uint8, end - at, at)))
            at = end
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint64), *parts])

    def _piece(self, codes: np.ndarray) -> np.ndarray:
        if len(codes) > len(self._powers):
            self._grow(len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self._values[codes] * self._powers[: len(codes)], out=sums[1:])
        edges = np.ones(len(codes) + 2, bool)
        edges[1:-1] = self._space[codes]
        edges = np.flatnonzero(edges[1:] != edges[:-1])
        starts, ends = edges[::2], edges[1::2]
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words (none if there are
    fewer words).  Runs are built by doubling, so the cost grows with the
    logarithm of the width."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, block = np.zeros(n, np.uint64), hashes
    size, done, scale, step = 1, 0, 1, _STEP
    while size <= width:
        if width & size:
            total += np.uint64(scale) * block[done : done + n]
            scale, done = scale * step & _MASK, done + size
        if 2 * size <= width:
            block = block[:-size] + np.uint64(step) * block[size:]
        size, step = 2 * size, step * step & _MASK
    return mix(total)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``width`` words that begins at one
    of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as an Arrow batch."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
