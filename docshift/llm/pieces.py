"""SentencePiece encoding and decoding of whole batches by matching pieces.

A task indexes the distinct words of a batch as one text with a suffix array.
Binary search finds every place where every vocabulary piece occurs; each is an
edge from its start to its end. The edges, sorted by position, are relaxed for all
words at once: of the pieces that end at a place, the one that the merges would
leave there follows the piece before it. Two neighbours are right if merging their
joined text gives just these two again. So the ids are those of the library's own
encoder for merge (BPE) models, found without merging any text.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from docshift.llm.text import portions, text_array

SPACE = "\u2581"  # stands for a blank in pieces
PORTION = 6 << 20
INDEXED_CHARS = 1 << 19  # of distinct words indexed at a time, some 100 bytes of memory each
START = -1  # the state before a word's first piece
MEMO_BITS = 21


@dataclasses.dataclass
class Vocabulary:
    """Pieces of a model and how merging builds them."""

    pieces: list[str]  # the normal ones
    ids: np.ndarray
    rank: np.ndarray  # order of merging into the piece; -1 for single characters
    left: np.ndarray  # the two pieces that the last merge joined
    right: np.ndarray
    pairs: np.ndarray  # sorted: left * n + right for all pairs that can merge
    pair_rank: np.ndarray
    byte_ids: np.ndarray
    content: list[bytes]  # of every id, for decoding


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a merge model whose pieces hold blanks only at their start."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    byte_ids = [i for i in every if model.is_byte(i)]
    normal = [i for i in every if i not in special and not model.is_byte(i)]
    pieces = [model.id_to_piece(i) for i in normal]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("pieces that span words are not supported")
    number = {p: i for i, p in enumerate(pieces)}
    scores = np.array([model.get_score(i) for i in normal])
    _, order = np.unique(-scores, return_inverse=True)  # equal scores merge from the left
    rank = np.where([len(p) == 1 for p in pieces], -1, order)
    pairs = {}
    for i, p in enumerate(pieces):
        for cut in range(1, len(p)):
            a, b = number.get(p[:cut]), number.get(p[cut:])
            if a is not None and b is not None:
                pairs[a, b] = i
    last = np.full((len(pieces), 2), -1)
    reachable = np.ones(len(pieces), bool)
    for i, p in enumerate(pieces):
        parts = [number.get(c, -1) for c in p]
        while len(parts) > 2:
            ways = [(rank[pairs[two]], k) for k, two in enumerate(zip(parts, parts[1:])) if two in pairs]
            if not ways:
                break
            k = min(ways)[1]
            parts[k:k + 2] = [pairs[parts[k], parts[k + 1]]]
        if len(parts) == 2 and pairs.get(tuple(parts)) == i:
            last[i] = parts
        elif len(p) > 1:
            reachable[i] = False  # merging never arrives at this piece
    keys = np.array([a * len(pieces) + b for a, b in pairs] or [0], np.int64)
    order = np.argsort(keys)
    content = [b"" if i in special else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
    return Vocabulary([p if ok else "" for p, ok in zip(pieces, reachable)], np.array(normal), rank, last[:, 0],
                      last[:, 1], keys[order], rank[np.array(list(pairs.values()) or [0])][order],
                      np.array(byte_ids), content)


class Neighbours:
    """Whether two pieces can stand side by side, with a memory of answers."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.keys = np.full(1 << MEMO_BITS, -1, np.int64)
        self.answers = np.zeros(1 << MEMO_BITS, bool)

    def fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = len(self.v.pieces)
        out = (a < 0) | (a >= n) | (b >= n)  # a word's start and unknown characters never merge
        ask = np.flatnonzero(~out)
        key = a[ask] * n + b[ask]
        slot = (key * 0x9E3779B1 >> 7) & ((1 << MEMO_BITS) - 1)
        new = np.flatnonzero(self.keys[slot] != key)
        answer = self.answers[slot]
        if len(new):
            fresh, back = np.unique(key[new], return_inverse=True)
            answer[new] = self._unmerged(fresh // n, fresh % n)[back]
            self.keys[slot[new]] = key[new]
            self.answers[slot[new]] = answer[new]
        out[ask] = answer
        return out

    def _unmerged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges of both pieces, the latest first. If the two parts at
        the border could ever have merged before the step undone last, they would
        have, and the pieces don't fit."""
        v, n = self.v, len(self.v.pieces)
        out = np.ones(len(a), bool)
        left = np.arange(len(a))
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while len(left):
            key = a * n + b
            at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
            merges = (v.pairs[at] == key) & (v.pair_rank[at] < limit)
            out[left[merges]] = False
            ra, rb = v.rank[a], v.rank[b]
            on = ~merges & ((ra >= 0) | (rb >= 0))
            a, b, ra, rb, left = a[on], b[on], ra[on], rb[on], left[on]
            first = ra > rb  # of equal ranks the left one merged earlier
            # A merge across the border stands left of b's: it wins with equal rank.
            limit = np.where(first, ra, rb + 1)
            a, b = np.where(first, v.right[a], a), np.where(first, b, v.left[b])
        return out


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start[i] ... start[i] + length[i] - 1 of all i in a row."""
    ends = np.cumsum(length)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


class SuffixArray:
    """Places of a text ordered by the characters that follow, up to a depth."""

    def __init__(self, codes: np.ndarray, depth: int):
        self.bits = max(int(codes.max(initial=1)).bit_length(), 1)
        self.width = 62 // self.bits
        key = np.zeros(len(codes), np.int64)
        for k in range(self.width):
            key <<= self.bits
            key[:len(codes) - k] |= codes[k:]
        self.levels, width = [], self.width
        while True:
            order = np.argsort(key)
            ordered = key[order]
            new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
            self.levels.append(ordered[new])
            if width >= depth:
                break
            rank = np.empty(len(key), np.int64)
            rank[order] = np.cumsum(new) - 1
            after = np.zeros(len(key), np.int64)
            after[:-width] = rank[width:]
            key, width = rank * len(self.levels[-1]) + after, width * 2
        self.depth = width
        self.order, self.begins = order, np.concatenate([np.flatnonzero(new), [len(codes)]])

    def _ranks(self, level: int, chars: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = self.levels[level]
        if level == 0:
            low = np.zeros(len(chars), np.int64)
            for k in range(self.width):
                low = low << self.bits | chars[:, k]
            rest = (self.width - length) * self.bits
            return np.searchsorted(known, low), np.searchsorted(known, low + (np.int64(1) << rest))
        half, base = chars.shape[1] // 2, len(self.levels[level - 1])
        a, a_end = self._ranks(level - 1, chars[:, :half], np.minimum(length, half))
        b, b_end = self._ranks(level - 1, chars[:, half:], np.maximum(length - half, 0))
        long = length > half
        low = np.where(long, a * base + b, a * base)
        high = np.where(long & (a_end > a), a * base + b_end, np.where(long, low, a_end * base))
        return np.searchsorted(known, low), np.searchsorted(known, high)

    def find(self, chars: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of all strings: (place, number of the string)."""
        low, high = self._ranks(len(self.levels) - 1, chars, length)
        first, count = self.begins[low], self.begins[high] - self.begins[low]
        return self.order[ranges(first, count)], np.repeat(np.arange(len(low)), count)


def encode_words(words: list[str], v: Vocabulary, fit: Neighbours) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and where each word's ids start."""
    text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.array([len(w) for w in words], np.int64)
    start = np.cumsum(length + 1) - length  # of each word in the text
    inside = np.zeros(len(text), bool)
    inside[ranges(start, length)] = True
    alphabet = np.flatnonzero(np.bincount(text[inside], minlength=1))
    numbers = np.zeros(int(text.max()) + 1, np.int64)
    numbers[alphabet] = np.arange(1, len(alphabet) + 1)
    codes = np.where(inside, numbers[text], 0)
    code = {chr(c): i + 1 for i, c in enumerate(alphabet)}
    longest = int(length.max(initial=1))
    usable = [i for i, p in enumerate(v.pieces) if p and len(p) <= longest and all(c in code for c in p)]
    depth = max([len(v.pieces[i]) for i in usable], default=1)
    suffixes = SuffixArray(codes, depth)
    chars = np.zeros((len(usable), suffixes.depth), np.int64)
    for row, i in enumerate(usable):
        chars[row, :len(v.pieces[i])] = [code[c] for c in v.pieces[i]]
    size = np.array([len(v.pieces[i]) for i in usable], np.int64)
    place, which = suffixes.find(chars, size)
    piece, size = np.array(usable, np.int64)[which], size[which]
    # A character that is no piece is an edge of its own, numbered after the pieces.
    single = np.zeros(len(text), bool)
    single[place[size == 1]] = True
    other = np.flatnonzero(inside & ~single)
    place, size = np.concatenate([place, other]), np.concatenate([size, np.ones(len(other), np.int64)])
    piece = np.concatenate([piece, len(v.pieces) + text[other].astype(np.int64)])

    offset = np.arange(len(text)) - np.repeat(np.concatenate([[0], start]), np.concatenate([[1], length + 1]))
    end = offset[place] + size
    order = np.argsort(end.astype(np.uint16) if longest < 1 << 16 else end, kind="stable")
    place, piece, size, end = place[order], piece[order], size[order], end[order]
    last = np.full(len(text) + 1, START, np.int64)
    came = np.zeros(len(text) + 1, np.int64)
    cuts = np.searchsorted(end, np.arange(1, longest + 2))
    for a, b in zip(cuts[:-1], cuts[1:]):
        ok = a + np.flatnonzero(fit.fit(last[place[a:b]], piece[a:b]))
        last[place[ok] + size[ok]], came[place[ok] + size[ok]] = piece[ok], size[ok]

    # Walk back from all words' ends at once, first counting, then filling in.
    pieces_in = np.zeros(len(words), np.int64)
    steps = []
    at, word = start + length, np.arange(len(words))
    while len(at := at[on := at > start[word]]):
        word = word[on]
        pieces_in[word] += 1
        steps.append((word, last[at]))
        at = at - came[at]
    ends = np.cumsum(pieces_in)
    found = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    for back, (word, token) in enumerate(steps):
        found[ends[word] - 1 - back] = token
    unknown = np.flatnonzero(found >= len(v.pieces))
    count = np.ones(len(found), np.int64)
    spelled = [chr(c).encode("utf-8", "replace") for c in found[unknown] - len(v.pieces)]
    count[unknown] = [len(x) for x in spelled]
    upto = np.concatenate([[0], np.cumsum(count)])
    out = np.repeat(v.ids[np.minimum(found, len(v.pieces) - 1)], count)
    out[ranges(upto[unknown], count[unknown])] = v.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return out.astype(np.int32), upto[np.concatenate([[0], ends])]


def encode_in_slices(words: list[str], v: Vocabulary, fit: Neighbours) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`encode_words`, indexing at most ``INDEXED_CHARS`` or one word at a time."""
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    ids, at, start = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
    while start < len(words):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + INDEXED_CHARS, "right")))
        found, places = encode_words(words[start:stop], v, fit)
        ids.append(found)
        at.append(at[-1][-1] + places[1:])
        start = stop
    return np.concatenate(ids), np.concatenate(at)


def encode_texts(column: pa.Array, v: Vocabulary, fit: Neighbours) -> pa.Array:
    """Lists of ids for a batch of texts; an empty or NULL text has none."""
    texts = pc.replace_substring(text_array(column), " ", SPACE)
    lists = pc.split_pattern(texts, SPACE)
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary
    code = words.indices.to_numpy().astype(np.int64)
    count = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    # Further blanks before a word belong to it, those at a text's end to each other.
    closes = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[code]
    ends = np.cumsum(count)
    closes[ends - 1] = ~empty
    kept = np.flatnonzero(closes)
    first = np.repeat(ends - count, count)[kept]  # of the same text
    blanks = kept - np.maximum(np.concatenate([[-1], kept[:-1]]), first - 1)
    which, units = pd.factorize(blanks * max(len(distinct), 1) + code[kept])
    blanks, number = np.divmod(units, max(len(distinct), 1))
    text = [SPACE * n + word for n, word in zip(blanks.tolist(), distinct.take(pa.array(number)).to_pylist())]
    doc = np.repeat(np.arange(len(count)), count)[kept]
    ids, at = encode_in_slices(text, v, fit)
    length = np.diff(at)[which]
    flat = ids[ranges(at[:-1][which], length)]
    total = np.bincount(doc, weights=length, minlength=len(count)).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(total)]), pa.int32()), pa.array(flat))


def decode_ids(lists: pa.Array, v: Vocabulary) -> pa.Array:
    """Texts of lists of ids; bytes that are no UTF-8 become replacement marks."""
    content = pa.array(v.content, pa.binary()).take(lists.flatten())
    length = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    starts = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
    raw = pc.binary_join(pa.ListArray.from_arrays(starts, content), b"")
    try:
        texts = raw.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())
    return pc.replace_substring_regex(texts, "^ ", "")  # the blank that encoding puts in front


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``docs`` with ``piece_ids``, ``n_pieces`` and ``round_trip``.

    ``piece_ids`` are the ids that the model's library gives for the whole text,
    without begin and end marks; ``round_trip`` tells whether decoding them gives
    the text again, which only fails for texts that hold the blank's stand-in
    U+2581. A NULL or empty text has no pieces. The three columns replace others
    of the same names.
    """
    vocabulary = load_vocabulary(model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = Neighbours(vocabulary)
        for batch in portions(batches, "text", PORTION):
            ids = encode_texts(batch.column("text"), vocabulary, fit)
            same = pc.equal(decode_ids(ids, vocabulary), pc.fill_null(batch.column("text"), ""))
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {
                "piece_ids": ids, "n_pieces": pc.list_value_length(ids).cast(pa.int64()), "round_trip": same})

    plain = docs.drop("piece_ids", "n_pieces", "round_trip")
    schema = StructType(list(plain.schema)).add("piece_ids", ArrayType(IntegerType())).add(
        "n_pieces", "long").add("round_trip", "boolean")
    return plain.mapInArrow(encoded, schema)
