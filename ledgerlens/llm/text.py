"""Word, phrase and batch helpers shared by the corpus operators.

They run inside Spark tasks on Arrow batches: words are hashed once with
xxHash, phrases are hashed from their words' hashes with array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

BASE = 0x9E3779B97F4A7C15  # odd multiplier of the phrase polynomial
MASK = (1 << 64) - 1


def byte_texts(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column, None where it is null."""
    return column.cast(pa.large_binary()).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def phrase_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each start; empty if there are fewer words.

    The hash of a phrase is a polynomial of its words' hashes, so the hashes
    of twice as many words follow from two shifted copies of the same array.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    covered, part, size = 0, hashes, 1
    while True:
        if length & size:
            out = out * np.uint64(pow(BASE, size, 1 << 64)) + part[covered:covered + count]
            covered += size
        if covered == length:
            return mix(out)
        part = part[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + part[size:]
        size *= 2


def key_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the rows that share the first column's value, from batches sorted by it.

    Only one group is held at a time; a group may span several batches.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[-1].column(0)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
