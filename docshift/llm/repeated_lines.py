"""Removing lines that many documents share: menus, notices, licence headers.

The lines found in many documents are indexed by a minimal perfect hash, cut
into shards and written to the shared folder. It gives every such line its own
place in two plain arrays, a fingerprint and a count, at about three bits a line.
Tasks then read documents once and probe the arrays. Lines are never joined or
shuffled as text, and a line that stands in every document costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pds
import pyarrow.fs as pfs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshift.llm.text import mixed, portions, text_array
from docshift.sources.sinks import materialize, new_run_dir

SPACES = " \t\n\x0b\x0c\r"
SHARD_LINES = 1_000_000  # lines a shard holds on average, about 13 MB


def split_lines(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of a batch and where each text starts; an empty text has one."""
    lists = pc.split_pattern(text_array(column), "\n")
    length = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.concatenate([[0], np.cumsum(length)])


def line_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line the number of its key, and the hashes and lengths of the keys.

    A key is the line without white space at its ends, A-Z lower-cased.
    """
    coded = pc.ascii_lower(pc.ascii_trim(lines, SPACES)).dictionary_encode()
    keys = coded.dictionary
    hashes = pd.util.hash_array(keys.to_numpy(zero_copy_only=False).astype(object), categorize=False) \
        if len(keys) else np.zeros(0, np.uint64)
    return coded.indices.to_numpy(), hashes, pc.utf8_length(keys).to_numpy(zero_copy_only=False)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit hashes.

    Keys that fall on a bit of their own set it; the others try again at the next
    level. A key's place is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ones = [np.bitwise_count(bits).astype(np.int64) for bits in levels]
        totals = np.cumsum([0] + [int(n.sum()) for n in ones])
        self.before = [total + np.cumsum(n) - n for total, n in zip(totals, ones)]

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level + 1)) % np.uint64(size * 8)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = len(keys) // 4 + 8  # bytes: two bits a key
            bit = cls._bit(keys, len(levels), size)
            alone = np.bincount(bit, minlength=size * 8) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[bit]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place; for a key outside the set any place, or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            bit = self._bit(keys[left], level, len(bits))
            byte, low = bits[bit >> 3], (bit & 7).astype(np.uint8)
            hit = (byte >> low) & 1 == 1
            below = np.bitwise_count(byte & ((np.uint8(1) << low) - np.uint8(1)))
            out[left[hit]] = before[bit[hit] >> 3] + below[hit]
            left = left[~hit]
        return out


def _build(group: pd.DataFrame) -> pd.DataFrame:
    keys = group["hash"].to_numpy().view(np.uint64)
    index = PerfectHash.of(keys)
    place = index.places(keys)
    marks, counts = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64)
    marks[place], counts[place] = keys, group["n_docs"].to_numpy()
    return pd.DataFrame({"shard": [group["shard"].iloc[0]], "levels": [[x.tobytes() for x in index.levels]],
                         "marks": [marks.tobytes()], "counts": [counts.tobytes()]})


def count_lines(docs: DataFrame) -> DataFrame:
    """In how many documents each line key occurs, as (hash, n_docs)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            lines, starts = split_lines(batch.column("text"))
            key, hashes, length = line_hashes(lines)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            once = np.unique(doc * max(len(hashes), 1) + key) % max(len(hashes), 1)
            n = np.bincount(once, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[length > 0].view(np.int64)), pa.array(n[length > 0])], ["hash", "n_docs"])

    return (docs.select("text").mapInArrow(counted, "hash long, n_docs long")
            .groupBy("hash").agg(F.sum("n_docs").alias("n_docs")))


def write_index(docs: DataFrame, min_docs: int) -> tuple[str, int]:
    """Index the lines found in at least ``min_docs`` documents.

    Returns the folder and the number of shards.
    """
    common = materialize(count_lines(docs).filter(F.col("n_docs") >= min_docs), "common-lines")
    shards = common.count() // SHARD_LINES + 1
    path = new_run_dir(docs.sparkSession, "line-index")
    (common.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))
     .groupBy("shard").applyInPandas(_build, "shard int, levels array<binary>, marks binary, counts binary")
     .write.partitionBy("shard").parquet(path))
    return path, shards


@lru_cache(maxsize=8)
def _shard(path: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray] | None:
    store, root = pfs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    if store.get_file_info(f"{root}/shard={shard}").type == pfs.FileType.NotFound:
        return None  # no line fell into this shard
    row = pds.dataset(f"{root}/shard={shard}", filesystem=store, format="parquet").to_table().to_pylist()[0]
    return (PerfectHash([np.frombuffer(x, np.uint8) for x in row["levels"]]),
            np.frombuffer(row["marks"], np.uint64), np.frombuffer(row["counts"], np.int64))


def documents_with(hashes: np.ndarray, path: str, shards: int) -> np.ndarray:
    """For each line hash the number of documents in the index, 0 if not there."""
    out = np.zeros(len(hashes), np.int64)
    # The remainder of the signed value, as in the shard column.
    home = hashes.view(np.int64) % shards
    for shard in np.unique(home):
        if found := _shard(path, int(shard)):
            index, marks, counts = found
            own = np.flatnonzero(home == shard)
            place = index.places(hashes[own])
            real = place >= 0
            real[real] = marks[place[real]] == hashes[own[real]]
            out[own[real]] = counts[place[real]]
    return out


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share.

    Lines are the same if they agree without white space at their ends and with
    A-Z lower-cased; keys of fewer than ``min_chars`` code points always stay.
    Every row counts as a document, repeated rows too. Returns all columns, with
    ``text`` rewritten where lines go, plus ``n_lines`` (before) and ``n_dropped``;
    these two replace columns of the same names. A NULL or empty text is one empty
    line and stays as it is. A document that loses all lines keeps an empty text.
    """
    path, shards = write_index(docs, min_docs)

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            lines, starts = split_lines(batch.column("text"))
            key, hashes, length = line_hashes(lines)
            common = (documents_with(hashes, path, shards) >= min_docs) & (length >= min_chars)
            stays = ~common[key]
            ends = np.concatenate([[0], np.cumsum(stays)])[starts]
            n_lines = np.diff(starts)
            n_dropped = n_lines - np.diff(ends)
            kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                            lines.filter(pa.array(stays)).cast(pa.string()))
            text = pc.if_else(pa.array(n_dropped > 0), pc.binary_join(kept, "\n"),
                              batch.column("text"))
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"text": text, "n_lines": pa.array(n_lines), "n_dropped": pa.array(n_dropped)}
            yield pa.RecordBatch.from_pydict(columns)

    plain = docs.drop("n_lines", "n_dropped")
    schema = StructType(list(plain.schema)).add("n_lines", "long").add("n_dropped", "long")
    return plain.mapInArrow(rewritten, schema)
