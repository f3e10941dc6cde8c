"""How the tokens of two tokenizers line up over a corpus.

Where tokens of both end at the same byte, a text can be cut, and each cut closes a
group of tokens of either side that cover the same bytes. The last tokens of a group
end together and form a link. How often two ids are linked in the whole corpus tells
which id of one vocabulary stands for which of the other.

Both tokenizers treat the parts between single blanks on their own, so a task aligns
each distinct part once and puts every text together from its parts. The links of each
text are written, four bytes each, then counted and scored. The table of linked ids is
broadcast. Of two tokens that end together one is the other's tail, so a token of n bytes
has at most n shorter partners, whatever the corpus: the two vocabularies bound the table
to the bytes of all their entries.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from docshift.llm.text import portions
from docshift.sources.sinks import materialize

# A single blank between visible characters begins a new token on both sides.
CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85]) (?=[^\s\x1c-\x1f\x85])")
CACHED_CHARS = 5_000_000  # of the parts that a worker keeps aligned
PORTION = 2 << 20         # bytes of text cut at a time
ALIGNED = ["n_a", "n_b", "n_groups"]
RESULT = [*ALIGNED, "n_links", "n_best", "count_sum", "groups"]


def _byte_alphabet() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def slice_groups(a_sizes: list[int], b_sizes: list[int]) -> list[tuple[int, int]]:
    """Where both lists of token sizes have a common end: for each, how many tokens
    of either list lie before it."""
    a = dict(zip(accumulate(a_sizes), range(1, len(a_sizes) + 1)))
    b = dict(zip(accumulate(b_sizes), range(1, len(b_sizes) + 1)))
    return [(a[end], b[end]) for end in sorted(a.keys() & b.keys())]


class Aligner:
    """Aligns parts of texts and keeps the latest ones.

    ``known`` holds for each part the number of tokens of either side and of groups,
    the links as packed numbers ``a * width + b``, and the groups as text. A part that
    a tokenizer doesn't give back byte by byte is None.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.no_padding()
        self.a.no_truncation()
        self.a.encode_special_tokens = True  # their strings are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_alphabet()
        entries = {i: bytes(alphabet[c] for c in entry) if set(entry) <= alphabet.keys() else entry.encode()
                   for entry, i in self.a.get_vocab().items()}
        self.a_bytes = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]
        self.width = len(self.b_bytes)
        self.packed = np.dtype(np.int32 if len(self.a_bytes) * self.width < 2**31 else np.int64)
        self.known: dict[str, tuple | None] = {}
        self.chars = 0

    def learn(self, parts: set[str]) -> None:
        new = [p for p in parts if p not in self.known]
        if self.chars > CACHED_CHARS:
            self.known, self.chars, new = {}, 0, list(parts)
        self.chars += sum(map(len, new))
        for start in range(0, len(new), 10_000):
            some = new[start:start + 10_000]
            encoded = self.a.encode_batch_fast([" " + p for p in some], add_special_tokens=False)
            for part, a, b in zip(some, encoded, self.b.encode(some, num_threads=1)):
                self.known[part] = self._aligned(part, a.ids, b)

    def _aligned(self, part: str, a: list[int], b: list[int]) -> tuple | None:
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + part.encode():
            return None
        links, groups, i, j = [], [], 0, 0
        for i_end, j_end in slice_groups(list(map(len, a_bytes)), list(map(len, b_bytes))):
            left, right = a[i_end - 1], b[j_end - 1]
            links.append(left * self.width + right)
            if i_end - i == j_end - j == 1:
                groups.append(f"{left}|{right}")
            else:
                groups.append(f"{','.join(map(str, a[i:i_end]))}|{','.join(map(str, b[j:j_end]))}")
            i, j = i_end, j_end
        size = self.packed.itemsize
        return len(a), len(b), len(links), b"".join([x.to_bytes(size, "little") for x in links]), ";".join(groups)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(byte_level, pieces)


def _sums(lists: pa.Array, values: np.ndarray) -> pa.Array:
    """The sum of each text's values, which follow each other as the texts do."""
    ends = np.cumsum(lists, dtype=np.int64)
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return pa.array(total[ends] - total[ends - lists])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """All columns of ``docs`` with the alignment of each whole ``text``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` links.
    ``count_sum`` adds up how often the ids of each link are linked in the corpus, and
    ``n_best`` counts the links whose count is the highest of their piece, ties
    included. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. A text that is NULL or
    empty, or that a tokenizer doesn't give back byte by byte, has zeros and no groups.
    Columns of ``docs`` with the names of results are replaced.
    """
    return _scored(_with_links(docs, byte_level_file, piece_file, digest=False), piece_file)


def alignment_digests(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """As :func:`align_tokens`, without ``text`` and with the SHA-256 of ``groups`` in
    its place, so that neither texts nor lists of ids are written."""
    return _scored(_with_links(docs, byte_level_file, piece_file, digest=True), piece_file)


def _with_links(docs: DataFrame, byte_level_file: str, piece_file: str, digest: bool) -> DataFrame:
    """``docs`` with the counts, the packed links and the groups of each text."""
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file, "rb") as file:
        pieces = file.read()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in portions(batches, "text", PORTION):
            cut = [CUT.split(text) if text else [] for text in batch.column("text").to_pylist()]
            aligner.learn(set().union(*cut))
            rows = []
            for parts in cut:
                found = [aligner.known[p] for p in parts]
                if not found or None in found:
                    rows.append((0, 0, 0, b"", ""))
                    continue
                n_a, n_b, n_groups, links, groups = zip(*found)
                text = ";".join(groups)
                rows.append((sum(n_a), sum(n_b), sum(n_groups), b"".join(links),
                             hashlib.sha256(text.encode()).hexdigest() if digest else text))
            columns = {c: batch.column(c) for c in kept}
            kinds = [pa.int64()] * 3 + [pa.binary(), pa.string()]
            columns |= {c: pa.array(v, kind) for c, v, kind in zip([*ALIGNED, "links", "groups"], zip(*rows), kinds)}
            yield pa.RecordBatch.from_pydict(columns)

    plain = docs.drop(*RESULT, "links")
    kept = [c for c in plain.columns if c != "text" or not digest]
    schema = StructType([f for f in plain.schema if f.name in kept])
    for name in ALIGNED:
        schema = schema.add(name, "long")
    schema = schema.add("links", "binary").add("groups", "string")
    return materialize(plain.mapInArrow(aligned, schema), "aligned-tokens")


def _links_of(batch: pa.RecordBatch) -> np.ndarray:
    """The packed links of all texts of a batch, one after the other."""
    count = int(np.sum(batch.column("n_groups").to_numpy()))
    joined = b"".join(batch.column("links").to_pylist())
    return np.frombuffer(joined, np.int64 if count and len(joined) == 8 * count else np.int32)


def _scored(texts: DataFrame, piece_file: str) -> DataFrame:
    """``texts`` with its links counted over the corpus and scored in place of ``links``."""
    width = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = np.unique(_links_of(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link.astype(np.int64)), pa.array(n)], ["link", "n"])

    counts = (texts.select("n_groups", "links").mapInArrow(counted, "link long, n long")
              .groupBy("link").agg(F.sum("n").alias("n")).toArrow().sort_by("link"))
    link, n = (counts.column(c).to_numpy() for c in ("link", "n"))
    highest = np.zeros(width, np.int64)
    np.maximum.at(highest, link % width, n)
    shared = texts.sparkSession.sparkContext.broadcast((link, n, n == highest[link % width]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = shared.value
        for batch in batches:
            at = np.searchsorted(link, _links_of(batch))
            size = batch.column("n_groups").to_numpy()
            columns = {c: batch.column(c) for c in batch.schema.names if c not in ("links", "groups")}
            yield pa.RecordBatch.from_pydict(columns | {
                "n_links": batch.column("n_groups"), "n_best": _sums(size, best[at]), "count_sum": _sums(size, n[at]),
                "groups": batch.column("groups")})

    schema = StructType([f for f in texts.schema if f.name not in ("links", "groups")])
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    return texts.mapInArrow(scored, schema.add("groups", "string"))
