"""Words, shingles and hashes of whole Arrow batches of text.

Tasks that work on texts get Arrow record batches. The functions here treat all
texts of a batch at once with Arrow and numpy, so Python does no work per word.
A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying loses nothing


def portions(batches: Iterable[pa.RecordBatch], column: str,
             most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text each.

    A single longer text comes alone. This bounds a task's memory whatever the
    lengths of its texts; the cuts copy nothing.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is usable."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def text_array(column: pa.Array) -> pa.Array:
    """A text column with 64-bit offsets and empty texts for NULLs.

    The rows are copied, as Arrow's ascii_lower fails on a slice of an array.
    """
    own = column.take(pa.array(np.arange(len(column))))
    return pc.fill_null(own.cast(pa.large_string()), "")


def word_hashes(column: pa.Array, lower=pc.ascii_lower) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, lower-cased, and where each text starts.

    The words of text i are ``hashes[starts[i]:starts[i + 1]]``. Each distinct
    word is hashed once per batch.
    """
    lists = pc.ascii_split_whitespace(lower(text_array(column)))
    words = lists.flatten()
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct.astype(object), categorize=False)[coded.indices.to_numpy()] \
        if len(distinct) else np.zeros(0, np.uint64)
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at the ends gives ""
    length = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(real)])
    return hashes[real], before[np.concatenate([[0], np.cumsum(length)])]


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``size`` words, and where each text starts.

    A text with fewer words has one shingle, its whole sequence of words; a text
    without words has none.
    """
    count = np.diff(starts)
    left = np.repeat(starts[1:], count) - np.arange(len(words))  # words from here to the text's end
    out = np.zeros(len(words), np.uint64)
    run = np.zeros(len(words), np.uint64)
    first = np.zeros(len(words), bool)
    first[starts[:-1][count > 0]] = True
    short = first & (left < size)
    for n in range(1, size + 1):
        run[:len(words) - n + 1] = run[:len(words) - n + 1] * MIX + words[n - 1:]
        chosen = short & (left == n) if n < size else left >= size
        out[chosen] = mixed(run[chosen] + np.uint64(n))
    kept = short | (left >= size)
    return out[kept], np.concatenate([[0], np.cumsum(kept)])[starts]
