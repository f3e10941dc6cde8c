"""Finding benchmark items inside training documents.

A test item is short and a document may be long, so whole documents and items
hardly resemble each other. Items are therefore partitioned by the size of their
shingle sets, and for each partition documents are cut into overlapping windows of
matching size. An item that a document contains fills a good part of one window,
and their MinHash values agree somewhere. Every such pair is then checked exactly:
the share of the item's shingles that the whole document contains. An item of so few
shingles that none may be missing is looked up by one of them instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pds
import pyarrow.fs as pfs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.text import portions, shingle_hashes, word_hashes
from docshift.sources.sinks import new_run_dir

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK = 8  # shingles; windows are made of whole blocks
# An item of five or more shingles fills at least a fifth of its window's. That no coordinate
# agrees then has a probability of 0.8 ** 48, about two in 100,000.
COORDINATES = 48
ITEMS_AT_ONCE = 20_000  # items whose tables a task holds at a time, about 20 MB

_random = np.random.default_rng(11)
MASKS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
FACTORS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """MinHash tables of some items, by the size of the windows they match."""

    def __init__(self, names: np.ndarray, texts: pa.Array):
        hashes, starts = shingle_hashes(*word_hashes(texts, pc.utf8_lower), SHINGLE_WORDS)
        self.names = names
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
        size = np.array([len(s) for s in self.sets])
        complete = np.flatnonzero((size > 0) & (size * (100 - PERCENT) < 100))  # none may be missing
        one = np.array([self.sets[i][0] for i in complete], np.uint64)
        order = np.argsort(one)
        self.complete, self.one = complete[order], one[order]
        size[complete] = 0
        doublings = np.ceil(np.log2(np.maximum(size, 1) / BLOCK)).clip(0).astype(int)
        self.levels = {}
        for level in np.unique(doublings[size > 0]):
            items = np.flatnonzero((doublings == level) & (size > 0))
            least = np.array([((self.sets[i][:, None] ^ MASKS) * FACTORS).min(0) for i in items])
            bits = int(np.ceil(np.log2(len(items) * 32 + 1024)))
            seen = np.zeros((COORDINATES, 1 << bits), bool)
            for k in range(COORDINATES):
                seen[k, self._low(least[:, k], bits)] = True
            order = np.argsort(least, axis=0)
            self.levels[int(level)] = items, bits, seen, order, np.take_along_axis(least, order, 0)

    def matches(self, hashes: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """(document, item, shared shingles) for each document containing an item."""
        size = np.diff(starts)
        doc = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(hashes)) - starts[doc]
        first = np.flatnonzero(place % BLOCK == 0)
        if not len(first):
            return []
        found = set()
        if len(self.one):
            at = np.minimum(np.searchsorted(self.one, hashes), len(self.one) - 1)
            hit = np.flatnonzero(self.one[at] == hashes)
            for d, a in set(zip(doc[hit].tolist(), at[hit].tolist())):
                b = np.searchsorted(self.one, self.one[a], "right")
                found.update((d, int(i)) for i in self.complete[a:b])
        for k in range(COORDINATES if self.levels else 0):
            least, of = np.minimum.reduceat((hashes ^ MASKS[k]) * FACTORS[k], first), doc[first]
            at = place[first] // BLOCK
            for level in range(max(self.levels) + 1):
                if level:  # two blocks become one
                    head = np.flatnonzero(at % 2 == 0)
                    least, of, at = self._with_next(least, of, head), of[head], at[head] // 2
                if level in self.levels:
                    items, bits, seen, order, values = self.levels[level]
                    window = self._with_next(least, of, np.arange(len(of)))
                    for w in np.flatnonzero(seen[k][self._low(window, bits)]):
                        a, b = (np.searchsorted(values[:, k], window[w], side) for side in ("left", "right"))
                        found.update((int(of[w]), int(items[i])) for i in order[a:b, k])
        out = []
        content, last = None, None
        for d, item in sorted(found):
            if d != last:
                content, last = np.unique(hashes[starts[d]:starts[d + 1]]), d
            shared = len(np.intersect1d(self.sets[item], content, assume_unique=True))
            if 100 * shared >= PERCENT * len(self.sets[item]):
                out.append((d, item, shared))
        return out

    @staticmethod
    def _low(least: np.ndarray, bits: int) -> np.ndarray:
        """Some bits of minima; their high bits are nearly always zero."""
        return (least >> np.uint64(8)) & np.uint64((1 << bits) - 1)

    @staticmethod
    def _with_next(least: np.ndarray, of: np.ndarray, at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(of) - 1)
        return np.where(of[after] == of[at], np.minimum(least[at], least[after]), least[at])


@lru_cache(maxsize=2)
def _index(path: str, block: int) -> ItemIndex:
    store, root = pfs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    rows = pds.dataset(f"{root}/block={block}", filesystem=store, format="parquet").to_table()
    return ItemIndex(rows.column("item_id").to_numpy(), rows.column("text").combine_chunks())


def _write_items(items: DataFrame) -> tuple[str, list[int]]:
    """The items in blocks of bounded size in the shared folder, for all tasks."""
    path = new_run_dir(items.sparkSession, "test-items")
    blocks = items.count() // ITEMS_AT_ONCE + 1
    (items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).cast("int"))
     .repartition("block").write.partitionBy("block").parquet(path))
    present = items.sparkSession.read.parquet(path).select("block").distinct() if items.head(1) else None
    return path, [r.block for r in present.collect()] if present is not None else []


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains.

    Columns: doc_id, item_id, n_shingles (of the item), n_found, containment. An
    item is contained when the document has at least 80 % of its distinct
    five-word shingles; words are compared in lower case. An item of fewer
    than five words is one shingle and only matches a document of just these
    words; items and documents without words match nothing. Rows that repeat are
    reported each time; NULL ids are reported as NULL.
    """
    path, blocks = _write_items(items)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            hashes, starts = shingle_hashes(*word_hashes(batch.column("text"), pc.utf8_lower), SHINGLE_WORDS)
            for block in blocks:
                index = _index(path, block)
                rows = index.matches(hashes, starts)
                size = [len(index.sets[i]) for _, i, _ in rows]
                names = pa.array(index.names, pa.int64(), from_pandas=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([d for d, _, _ in rows], pa.int64())),
                     names.take(pa.array([i for _, i, _ in rows], pa.int64())),
                     pa.array(size, pa.int64()), pa.array([n for _, _, n in rows], pa.int64()),
                     pa.array([n / q for (_, _, n), q in zip(rows, size)], pa.float64())],
                    ["doc_id", "item_id", "n_shingles", "n_found", "containment"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        searched, "doc_id long, item_id long, n_shingles long, n_found long, containment double")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    path, blocks = _write_items(items)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            hashes, starts = shingle_hashes(*word_hashes(batch.column("text"), pc.utf8_lower), SHINGLE_WORDS)
            clean = np.ones(batch.num_rows, bool)
            for block in blocks:
                clean[[d for d, _, _ in _index(path, block).matches(hashes, starts)]] = False
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(cleaned, docs.schema)
