"""Simple-8b: unsigned integers packed into 64-bit words.

The top 4 bits of a word select how many values share the other 60 bits evenly: 60
values of 1 bit, 30 of 2, and so on to 1 of 60.  Selector 15 is an escape: the next word
is one value of up to 64 bits as it is.  The last word of a sequence may hold room for
more values than are left; readers know their number.
"""

import numpy as np

#: Values in a word, by selector.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15


def _shifts(count: int) -> tuple[np.ndarray, int]:
    width = 60 // count
    return np.arange(count, dtype=np.uint64) * np.uint64(width), width


def pack(values: np.ndarray) -> np.ndarray:
    """The words of ``values``, each taking as many of the next values as fit."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    bits = np.searchsorted(np.uint64(1) << np.arange(60, dtype=np.uint64), values, side="right").astype(np.uint8)
    bits[values >> np.uint64(60) > 0] = 64
    selectors = np.full(n, ESCAPE, np.uint8)
    widest = {1: np.concatenate((bits, np.zeros(60, np.uint8)))}
    for size in (1, 2, 4, 8, 16):
        w = widest[size]
        widest[2 * size] = np.maximum(w[:-size], w[size:])
    for selector in reversed(range(len(COUNTS))):
        count = COUNTS[selector]
        size = 1 << (count.bit_length() - 1)
        w = widest[size]
        most = np.maximum(w[:n], w[count - size : count - size + n])
        selectors[most <= 60 // count] = selector
    steps = np.array([*COUNTS, 1, 1])[selectors].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selectors[starts]
    places = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    padded = np.concatenate((values, np.zeros(60, np.uint64)))
    for selector, count in enumerate(COUNTS):
        own = chosen == selector
        if own.any():
            shifts, _ = _shifts(count)
            parts = padded[starts[own][:, None] + np.arange(count)] << shifts
            words[places[own]] = np.bitwise_or.reduce(parts, axis=1) | np.uint64(selector << 60)
    own = chosen == ESCAPE
    words[places[own]] = np.uint64(ESCAPE << 60)
    words[places[own] + 1] = values[starts[own]]
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values of ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    if (selectors == ESCAPE).any():
        raw = np.zeros(len(words), bool)
        for i in np.flatnonzero(selectors == ESCAPE):
            if not raw[i]:
                raw[i + 1] = True
    else:
        raw = None
    counts = np.array([*COUNTS, 0, 0])[selectors]
    if raw is not None:
        counts[raw] = 1
        selectors[raw] = -1
    starts = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), np.uint64)
    for selector, count in enumerate(COUNTS):
        own = selectors == selector
        if own.any():
            shifts, width = _shifts(count)
            values[starts[own][:, None] + np.arange(count)] = (words[own][:, None] >> shifts) & np.uint64((1 << width) - 1)
    if raw is not None:
        values[starts[raw]] = words[raw]
    return values[:n]
