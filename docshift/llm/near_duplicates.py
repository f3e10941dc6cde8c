"""Groups of near-duplicate documents by the overlap of their word shingles.

Every distinct set of shingles gets a MinHash signature, which is cut into bands of
a few coordinates. Each set is posted once per band, under the band's values, so
postings grow in proportion to the sets. Sets that share a posting list and collide in
enough coordinates are compared in full. Two measures keep large groups of copies
affordable:

* Identical sets are one node, whatever the number of documents.
* A posting list first links its members to a few of them (hubs), which takes one
  comparison per member instead of one per pair. Only members that are still in
  different components are then compared pair by pair. Every pair of sets that
  collides often enough is thus compared, or already known to be in one component.

Signatures are a random test: of pairs that overlap by exactly 0.8, about one in 3,600
collides too seldom and is not compared. Its link is lost unless other copies connect
the two. Pairs that overlap more are missed less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.lookup import sized
from docshift.llm.text import MIX, mixed, portions, shingle_hashes, word_hashes
from docshift.operators.components import connected_components
from docshift.sources.sinks import materialize

COORDINATES = 128
# Sets that overlap by 0.8 collide in 102.4 of 128 coordinates, with a deviation of
# 4.5: fewer than 86 collisions happen about once in four thousand such pairs. The
# closer this limit is to 102, the fewer texts meet that only share a long passage.
COLLISIONS = 86
# Sets that overlap by 0.8 share all 5 values of a band once in three bands, and none of
# 32 bands once in some 300,000 pairs. Unrelated texts hardly ever share a band.
BANDS, BAND_COORDINATES = 32, 5
MARK_BITS = 4  # of each coordinate's value, by which two sets are compared
HUB_ROUNDS = 2
HASH_BYTES = 5  # of a shingle in a stored set; enough within a pair of documents

_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
# The bands take every coordinate once before any is taken again, and none twice in a band.
_once = COORDINATES - COORDINATES % BAND_COORDINATES
BAND_PLACES = np.concatenate([_random.permutation(COORDINATES)[:_once], _random.permutation(COORDINATES)[
    :BANDS * BAND_COORDINATES - _once]]).reshape(BANDS, BAND_COORDINATES)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document the size, name, bands and marks of its shingle set."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 1 << 20):
            hashes, starts = shingle_hashes(*word_hashes(batch.column("text")), shingle_words)
            size, names = [], []
            for a, b in zip(starts[:-1], starts[1:]):
                s = np.unique(hashes[a:b])
                size.append(len(s))
                names.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
            bands, marks = _signatures(hashes, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(names, pa.binary()),
                 bands, marks], ["doc_id", "n_shingles", "name", "bands", "marks"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, name binary, bands array<long>, marks array<long>")


def contents(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """(node, n_shingles, content): the whole shingle sets of the documents in ``nodes``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 1 << 20):
            hashes, starts = shingle_hashes(*word_hashes(batch.column("text")), shingle_words)
            sets = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            cut = [(s >> np.uint64(64 - 8 * HASH_BYTES)).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                   for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([len(s) for s in sets], pa.int64()), pa.array(cut, pa.binary())],
                ["node", "n_shingles", "content"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(sized(nodes), "node", "left_semi")
    return chosen.mapInArrow(listed, "node long, n_shingles long, content binary").dropDuplicates(["node"])


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Per text the hashes of its signature's bands, and marks to compare signatures by.

    The signature has the least hash under each coordinate. The marks hold the lowest
    bits of all values, one bit of 64 coordinates in each number. A text without
    shingles has neither.
    """
    full = np.diff(starts) > 0
    values = np.zeros((int(full.sum()), COORDINATES), np.int32)
    if len(values):
        for i, (factor, term) in enumerate(zip(FACTORS, TERMS)):
            values[:, i] = np.minimum.reduceat(hashes * factor + term, starts[:-1][full]) >> np.uint64(33)
    bits = [np.packbits(values >> bit & 1, axis=1).view(np.int64) for bit in range(MARK_BITS)]

    def lists(rows: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(full)]) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))

    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for places in BAND_PLACES.T:
        bands = mixed(bands * MIX + values[:, places].astype(np.uint64))
    return lists(bands.view(np.int64)), lists(np.concatenate(bits, axis=1))


def _members(content: bytes) -> np.ndarray:
    out = np.zeros((len(content) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(content, np.uint8).reshape(-1, HASH_BYTES)
    return out.view(np.uint64).ravel()


def overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``percent`` of their union."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "content_a"):
            shared = [len(np.intersect1d(_members(x), _members(y), assume_unique=True)) for x, y in
                      zip(batch.column("content_a").to_pylist(), batch.column("content_b").to_pylist())]
            both = np.array(shared, np.int64)
            union = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy() - both
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))

    side = {x: sets.select(F.col("node").alias(x), F.col("content").alias(f"content_{x}"),
                           F.col("n_shingles").alias(f"n_{x}")) for x in "ab"}
    return pairs.join(side["a"], "a").join(side["b"], "b").select(
        "a", "b", "content_a", "content_b", "n_a", "n_b").mapInArrow(compared, "a long, b long")


def _collide(x: str, y: str) -> Column:
    """Whether two columns of marks agree in enough coordinates.

    Different values may have equal marks, so this passes all pairs with enough
    collisions and a few more.
    """
    numbers = COORDINATES // 64
    differ = []
    for i in range(numbers):
        either = [F.col(x)[i + numbers * bit].bitwiseXOR(F.col(y)[i + numbers * bit]) for bit in range(MARK_BITS)]
        differ.append(F.bit_count(reduce(Column.bitwiseOR, either)))
    return reduce(Column.__add__, differ) <= COORDINATES - COLLISIONS


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the sets of their shingles share ``percent`` of
    their union; ``component_id`` is the smallest doc_id that links lead to, and
    ``kept`` marks that document. Texts are compared by words, with A-Z
    lower-cased. A text of fewer words than a shingle is one shingle; a text
    without words is linked with nothing. A document without a doc_id is linked
    with nothing and has no component. Rows that repeat a doc_id share its links.
    """
    sketches = materialize(sketch(docs, shingle_words), "signature-bands")
    real = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    names = real.groupBy("name").agg(F.min("doc_id").alias("node"))
    posted = (real.select("name", "doc_id", "bands").join(names, "name").filter("doc_id = node")
              .select("node", F.explode("bands").alias("list")))
    shared = posted.groupBy("list").agg(F.min("node").alias("x"), F.max("node").alias("y")).filter("x < y")
    posted = materialize(posted.join(shared.select("list"), "list"), "postings")
    linked = materialize(posted.select("node").distinct(), "linked-nodes")
    signatures = materialize(real.select(F.col("doc_id").alias("node"), "marks").join(sized(linked), "node")
                             .dropDuplicates(["node"]), "linked-marks")
    sets = materialize(contents(docs, linked, shingle_words), "linked-sets")

    components = linked.select("node", F.col("node").alias("component"))
    links = None
    for turn in range(HUB_ROUNDS + 1):
        # Posting lists whose members lie in several components.
        placed = posted.join(components, "node")
        order = F.col("node") if turn == 0 else F.xxhash64("node", F.lit(turn))
        lists = placed.groupBy("list").agg(
            F.min("component").alias("x"), F.max("component").alias("y"),
            F.min_by("node", order).alias("hub"), F.min_by("component", order).alias("hub_component")).filter("x < y")
        if turn < HUB_ROUNDS:
            pairs = (placed.join(lists, "list").filter("component <> hub_component")
                     .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
            pairs = (pairs.join(signatures.select(F.col("node").alias("a"), F.col("marks").alias("ma")), "a")
                     .join(signatures.select(F.col("node").alias("b"), F.col("marks").alias("mb")), "b")
                     .filter(_collide("ma", "mb")).select("a", "b"))
        else:
            apart = materialize(placed.join(lists.select("list"), "list").select("node", "component").distinct(), "apart")
            pairs = _open_pairs(apart, sets, signatures, percent)
        pairs = materialize(pairs, "candidates")
        if pairs.isEmpty():
            continue
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        found = overlapping(pairs, sets.join(sized(wanted), "node", "left_semi"), percent)
        links = materialize(found if links is None else found.union(links), "links")
        stars = connected_components(links)
        links = stars.filter("node <> component").toDF("a", "b")
        components = materialize(linked.join(stars, "node", "left").select(
            "node", F.coalesce("component", "node").alias("component")), "placed-nodes")

    return (sketches.select("doc_id", "n_shingles", "name")
            .join(names, "name", "left").join(components, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, n_shingles, list, reach): the rarest shingles of each node.

    ``reach`` counts the shingle itself and all commoner ones of the node. If it is
    the rarest that two sets share, they share no more than the smaller reach. Rows
    too short for any overlap of ``percent`` are left out. Shingles that no other
    node has are the rarest and need no row.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "content", 1 << 20):
            members = [_members(x) for x in batch.column("content").to_pylist()]
            rows = np.repeat(np.arange(len(members)), [len(x) for x in members])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(rows)), batch.column("n_shingles").take(pa.array(rows)),
                 pa.array(np.concatenate(members).view(np.int64))], ["node", "n_shingles", "list"])

    whole = sets.join(sized(nodes.select("node")), "node", "left_semi")
    shingles = whole.select("node", "n_shingles", "content").mapInArrow(listed, "node long, n_shingles long, list long")
    shared = shingles.groupBy("list").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = shingles.join(shared, "list").groupBy("node", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("n", "list"))).alias("ranked"))
    return (ranked.select("node", "n_shingles", F.size("ranked").alias("shared"), F.posexplode("ranked.list").alias("at", "list"))
            .select("node", "n_shingles", "list", (F.col("shared") - F.col("at")).alias("reach"))
            .filter(100 * F.col("reach") >= percent * F.col("n_shingles")))


def _open_pairs(apart: DataFrame, sets: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """All colliding pairs of sets that are still in different components.

    Here remain texts that share a long passage, or a common origin, but too little
    else. Nearly all of them collide with each other, so the rarest shingle that two
    sets share must also leave room for the overlap asked for. In each list, members
    outside its most common component meet all others.
    """
    # The smaller set of a pair needs a shingle that leaves room for one of its size.
    leading = (100 + percent) * F.col("reach") >= 2 * percent * F.col("n_shingles")
    posted = materialize(_rare_shingles(apart, sets, percent).withColumn("leading", leading).join(apart, "node"), "rare-shingles")
    sizes = posted.groupBy("list", "component").agg(F.count("*").alias("n"), F.max("leading").alias("leading"))
    main = sizes.groupBy("list").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                     F.count("*").alias("n"), F.max("leading").alias("led")).filter("n > 1 AND led")
    members = (posted.join(main.select("list", "main"), "list")
               .join(signatures.select("node", "marks"), "node"))
    small = members.filter("leading").select(
        "list", "main", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("n_shingles").alias("na"),
        F.col("marks").alias("ma"), F.col("reach").alias("ra"))
    large = members.select(
        "list", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("n_shingles").alias("nb"),
        F.col("marks").alias("mb"), F.col("reach").alias("rb"), (F.col("component") == F.col("main")).alias("b_main"))
    meet = ((F.col("ca") != F.col("cb")) & (F.struct("na", "a") < F.struct("nb", "b"))
            & ((100 + percent) * F.least("ra", "rb") >= percent * (F.col("na") + F.col("nb"))) & _collide("ma", "mb"))
    found = [x.join(y, (x["list"] == y["list"]) & meet).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             for x, y in [(small.filter("ca <> main"), large), (small.filter("ca = main"), large.filter("NOT b_main"))]]
    return found[0].union(found[1]).distinct()


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates of others, one row of each group.

    Of rows that repeat a doc_id one stays. Rows without a doc_id all stay, as
    nothing tells them apart.
    """
    out = near_duplicates(docs, shingle_words, percent).filter(~F.col("kept") & F.col("doc_id").isNotNull())
    gone = materialize(out.select("doc_id").distinct(), "dropped-copies")
    stay = docs.join(sized(gone), "doc_id", "left_anti")
    repeated = materialize(docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL"), "repeated-ids")
    if repeated.isEmpty():
        return stay
    twice = stay.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stay.join(repeated.select("doc_id"), "doc_id", "left_anti").unionByName(twice)
