"""How much a text resembles a target collection rather than the whole corpus.

Two n-gram models share one vocabulary and one way of smoothing: the target model
counts the documents one would like more of, the background model counts all. The
difference of a document's losses per token is its score; the lower, the closer it
is to the target.

The loss of a text is a sum of terms: one for each word, one for each word that
another follows, and one for each pair of neighbours. The terms are a written table
that grows with the corpus. The most frequent ones are also held in memory by every
task; the others are joined to the words and pairs of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshift.llm.lookup import sized
from docshift.llm.text import MIX, mixed, portions, word_hashes
from docshift.sources.sinks import materialize

LEAST = 2  # occurrences of a word or pair that count, at any size of the corpus
PAIR_WEIGHT = 0.6  # of the pair's probability; the rest is the word's own
NUMBERED = 200_000  # frequent words that go by short numbers, which shuffle as fewer bytes
HELD = 2_000_000  # frequent terms that every task holds; the others are joined
SIEVE_BITS = 28  # of a term's key, in a sieve of 32 MB at any size of the corpus
PORTION = 2 << 20  # bytes of text that a task treats at a time
NONE = 0  # in place of a word: the start of a text, or no second word in a term


def _grouped(target: np.ndarray, *keys: np.ndarray) -> list[pa.Array]:
    """Distinct keys with how often they occur, in all and in target rows."""
    _, first, which = np.unique(_term_keys(*keys) if len(keys) > 1 else keys[0], return_index=True,
                                return_inverse=True)
    return [*(pa.array(k[first]) for k in keys), pa.array(np.bincount(which, minlength=len(first))),
            pa.array(np.bincount(which, weights=target, minlength=len(first)).astype(np.int64))]


def _term_keys(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    """One 64-bit key for a pair of words, either of which may be NONE."""
    return mixed(mixed(before.view(np.uint64) + np.uint64(1)) * MIX + own.view(np.uint64)).view(np.int64)


def _places(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where keys are in a sorted array, or -1.

    The keys are looked up in order, which reads the array from start to end instead
    of all over and takes a fraction of the time.
    """
    if not len(among):
        return np.full(len(keys), -1)
    order = np.argsort(keys)
    keys = keys[order]
    found = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    at = np.empty(len(keys), np.int64)
    at[order] = np.where(among[found] == keys, found, -1)
    return at


def _numbers(words: np.ndarray, numbered: np.ndarray) -> np.ndarray:
    """Short numbers from 1 for the numbered words; the others keep their hashes."""
    at = _places(words, numbered)
    return np.where(at >= 0, at + 1, words)


def _neighbours(column: pa.Array, numbered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word the word before it (NONE at the start), itself, and the
    document it is in."""
    words, starts = word_hashes(column)
    own = _numbers(words.view(np.int64), numbered)
    before = np.concatenate([[NONE], own[:-1]])[:len(own)]
    size = np.diff(starts)
    before[starts[:-1][size > 0]] = NONE
    return before, own, np.repeat(np.arange(len(size)), size)


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``n``, at most ``most``; rows of equal ``n`` are all in or all out."""
    levels = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, rows = None, 0
    for level in levels:
        rows += level["count"]
        if rows > most:
            break
        least = level["n"]
    return counts.filter(F.col("n") >= least) if least is not None else counts.limit(0)


def fit_terms(docs: DataFrame, target: DataFrame) -> tuple[DataFrame, np.ndarray, list[float]]:
    """The terms of both models, the numbered words, and the losses of a rare word.

    ``target`` names the documents of the target collection by doc_id. A term has
    its key, how often it occurs (``n``), and what it adds to the ``background``
    and ``target`` losses over those of a rare word at the start of a text. Counts
    are summed per batch before they are shuffled, so frequent words are no burden.
    """
    wanted = materialize(target.select("doc_id", F.lit(1).alias("wanted")).filter("doc_id IS NOT NULL")
                         .distinct(), "target-ids")
    marked = docs.select("doc_id", "text").join(sized(wanted), "doc_id", "left").select("text", "wanted")

    def chosen(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("wanted").is_valid().to_numpy(zero_copy_only=False)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", PORTION):
            found, starts = word_hashes(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                _grouped(np.repeat(chosen(batch), np.diff(starts)), found.view(np.int64)), ["word", "n", "n_target"])

    sums = [F.sum("n").alias("n"), F.sum("n_target").alias("n_target")]
    counts = materialize(marked.mapInArrow(words, "word long, n long, n_target long").groupBy("word").agg(*sums),
                         "word-counts")
    common = F.col("n") >= LEAST
    total = counts.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in (
        F.col("n"), F.col("n_target"), common.cast("long"), F.when(common, 0).otherwise(F.col("n")),
        F.when(common, 0).otherwise(F.col("n_target"))))).first()
    size = [total[0] + total[2] + 1, total[1] + total[2] + 1]  # each word and the rare ones together count one more
    rare = [-float(np.log((total[3 + i] + 1) / size[i])) for i in (0, 1)]
    numbered = np.sort(_most_frequent(counts.filter(common), NUMBERED).select("word").toArrow()
                       .column("word").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(numbered)

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = _numbers(batch.column("word").to_numpy(), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(word), *batch.columns[1:]], batch.schema.names)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", PORTION):
            before, own, doc = _neighbours(batch.column("text"), shared.value)
            inner = before != NONE
            yield pa.RecordBatch.from_arrays(_grouped(chosen(batch)[doc[inner]], before[inner], own[inner]),
                                             ["before", "own", "n", "n_target"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = _term_keys(batch.column("before").to_numpy(), batch.column("own").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(key), *batch.columns[2:]], ["key", *batch.schema.names[2:]])

    known = materialize(counts.filter(common).mapInArrow(renamed, counts.schema), "known-words")
    counted = materialize(marked.mapInArrow(pairs, "before long, own long, n long, n_target long")
                          .groupBy("before", "own").agg(*sums).filter(common), "common-pairs")

    def with_words(pairs: DataFrame, words: DataFrame) -> DataFrame:
        for side in ("before", "own"):
            pairs = pairs.join(words.select(F.col("word").alias(side), F.col("n").alias(f"{side}_n"),
                                            F.col("n_target").alias(f"{side}_n_target")), side)
        return pairs

    # Most pairs consist of numbered words, whose counts fit in memory, so only the others are shuffled.
    short = {c: F.col(c).between(1, len(numbered)) for c in ("word", "before", "own")}
    both = short["before"] & short["own"]
    found = with_words(counted.filter(both), F.broadcast(known.filter(short["word"]))).unionByName(
        with_words(counted.filter(~both), sized(known)))

    def gain(n: str, of: int) -> F.Column:
        """What a pair takes off the loss of its second word alone."""
        after = F.col(n) / F.greatest(F.col(f"before_{n}"), F.lit(1))
        alone = (F.col(f"own_{n}") + 1) / F.lit(float(size[of]))
        return -F.log1p(PAIR_WEIGHT / (1 - PAIR_WEIGHT) * after / alone)

    alone = [-F.log((F.col(n) + 1) / F.lit(float(size[i]))) - rare[i] for i, n in enumerate(("n", "n_target"))]
    backing = [F.when(F.col(n) > 0, -float(np.log(1 - PAIR_WEIGHT))).otherwise(0.0) for n in ("n", "n_target")]
    nothing = F.lit(NONE).cast("long")
    parts = [(found, F.col("before"), F.col("own"), [gain("n", 0), gain("n_target", 1)]),
             (known, nothing, F.col("word"), alone), (known, F.col("word"), nothing, backing)]
    terms = None
    for rows, before, own, (background, wanted_loss) in parts:
        part = rows.select(before.alias("before"), own.alias("own"), "n",
                           background.cast("float").alias("background"), wanted_loss.cast("float").alias("target"))
        terms = part if terms is None else terms.unionByName(part)
    return materialize(terms.mapInArrow(keyed, "key long, n long, background float, target float"),
                       "model-terms"), numbered, rare


def _sieve(terms: DataFrame) -> np.ndarray:
    """A bit for the first SIEVE_BITS bits of a key, set if a term may have it.

    Words and pairs whose bit is not set have no term and need not be joined.
    """
    place = F.shiftrightunsigned("key", 64 - SIEVE_BITS)
    found = terms.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).toArrow()
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.uint64)
    sieve[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return sieve


def _passes(keys: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    place = keys.view(np.uint64) >> np.uint64(64 - SIEVE_BITS)
    return (sieve[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def score_domain(docs: DataFrame, target: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_tokens, target_loss, background_loss and
    their difference, all per token.

    A text without words has no tokens and NULL losses. A document without a
    doc_id is scored but is never in the target; without any target document both
    models smooth to their vocabulary.
    """
    terms, numbered, rare = fit_terms(docs, target)
    frequent = _most_frequent(terms, HELD).select("key", "background", "target").toArrow()
    order = np.argsort(frequent.column("key").to_numpy())
    all_held = len(order) == terms.count()
    shared = docs.sparkSession.sparkContext.broadcast(
        (numbered, _sieve(terms), *(frequent.column(c).to_numpy()[order] for c in ("key", "background", "target"))))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with its sums over the held terms, and a row for
        each other word or pair that may have a term. The former have a key only to be spread."""
        numbered, sieve, held, *losses = shared.value
        for batch in portions(batches, "text", PORTION):
            before, own, doc = _neighbours(batch.column("text"), numbered)
            inner = before != NONE
            nothing = np.full(len(own), NONE)
            n = np.bincount(doc, minlength=batch.num_rows)
            sums = [n * x for x in rare]
            left = []
            for in_doc, a, b in ((doc, nothing, own), (doc[inner], before[inner], nothing[inner]),
                                 (doc[inner], before[inner], own[inner])):
                keys = _term_keys(a, b)
                known = _passes(keys, sieve)
                in_doc, keys = in_doc[known], keys[known]
                at = _places(keys, held)
                here = at >= 0
                for i, loss in enumerate(losses):
                    sums[i] = sums[i] + np.bincount(in_doc[here], weights=loss[at[here]], minlength=batch.num_rows)
                left.append((in_doc[~here], keys[~here]))
            row = batch.column("row").to_numpy()
            result = pa.StructArray.from_arrays([batch.column("doc_id"), pa.array(n), *map(pa.array, sums)],
                                                [f.name for f in schema["result"].dataType])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(mixed(row.view(np.uint64)).view(np.int64)), result], schema.names)
            if not all_held:
                in_doc, keys = (np.concatenate(x) for x in zip(*left))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[in_doc]), pa.array(keys), pa.nulls(len(keys), result.type)], schema.names)

    schema = StructType().add("row", "long").add("key", "long").add("result", StructType().add("doc_id", "long").add(
        "n_tokens", "long").add("background_sum", "double").add("target_sum", "double"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        summed, schema)
    if all_held:
        rows = rows.select("result.*")
    else:
        # The key of a document's own row is no term's, or adds nothing if it is.
        loss = {c: F.when(F.col("result").isNull(), F.col(c)) for c in ("background", "target")}
        rows = rows.join(terms.drop("n"), "key", "left").groupBy("row").agg(
            F.max("result").alias("result"), *(F.sum(x).alias(c) for c, x in loss.items())).select(
            "result.doc_id", "result.n_tokens", *((F.col(f"result.{c}_sum") + F.coalesce(c, F.lit(0.0))).alias(f"{c}_sum")
                                                  for c in loss))
    per_token = [F.when(F.col("n_tokens") > 0, F.col(f"{c}_sum") / F.col("n_tokens")) for c in ("target", "background")]
    return rows.select("doc_id", "n_tokens", per_token[0].alias("target_loss"), per_token[1].alias("background_loss"),
                       (per_token[0] - per_token[1]).alias("difference"))
