"""Words of many texts as 64-bit numbers, computed over whole columns at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\f\r"
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; different numbers stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_classes(separators: bytes, fold: bool = True) -> np.ndarray:
    """A number for every byte: 0 for separators, with ``fold`` the same for a letter in either case, else its own."""
    own = bytes(range(256))
    folded = np.frombuffer(own.lower() if fold else own, np.uint8)
    classes = mixed((folded.astype(np.uint64) + np.uint64(1)) * np.uint64(FACTOR))
    classes[list(separators)] = 0
    return classes


@lru_cache(maxsize=2)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, FACTOR, np.uint64), np.full(length, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def byte_runs(texts: pa.Array, classes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes, in order: ids, starts and ends.

    Neighbours stay in one run if their ``kinds`` have a common bit; bytes of
    kind 0 are in no run. After the runs come every text's number of runs, and the bytes that starts and
    ends refer to. An id is a polynomial hash of the run's bytes, taken from
    running sums over the whole column. Two of a billion runs share an id with
    a chance of about one in ten. Null texts have no runs.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if not data.size:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint64), none, none, np.zeros(len(texts), np.int64), data
    kind = np.zeros(data.size + 2, np.uint8)
    kind[1:-1] = kinds[data]
    edge = (kind[1:] & kind[:-1] == 0) & (kind[1:] | kind[:-1] > 0)
    edge[bounds] = True  # a text ends the run at its end
    edges = np.flatnonzero(edge)
    own = kind[edges[:-1] + 1] != 0
    starts, ends = edges[:-1][own], edges[1:][own]
    up, down = powers(1 << (data.size - 1).bit_length())
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(classes[data] * up[: data.size], out=sums[1:])
    ids = mixed((sums[ends] - sums[starts]) * down[starts])
    return ids, starts, ends, np.diff(np.searchsorted(starts, bounds)), data


def word_ids(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words of ``texts`` in order, and every text's number of words."""
    ids, _, _, counts, _ = byte_runs(texts, classes, classes != 0)
    return ids, counts
