"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects a vector at random and finds the nearest points of the
E8 lattice, whose cells are almost round. Vectors that point the same way fall into the
same cell or into neighbouring ones, so a vector is listed under its own cell and the
nearest neighbours, and vectors listed under one cell are compared by their cosine in
double precision.

Groups of copies are drawn together first. Vectors that share their cell in the first
table form a bundle if all lie so close to its middle that any two of them are linked.
Only the middles are listed in the tables. How far two middles are apart tells for most
pairs of bundles that all of their vectors are linked, or none. Only for the others are
their vectors compared. So a group of copies costs about as much as a few vectors.

A pair is counted in only one of the cells that list both, the one with the least hash.
So links are counted cell by cell, without ever writing down pairs. A cell with many
middles is compared in blocks, each by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.lookup import sized
from docshift.operators.components import connected_components
from docshift.sources.sinks import materialize

LEAST_COSINE = 0.9
TABLES = 6
BLOCKS = 3              # lattice points that together name a cell
SCALE = 0.5             # of the projections: the larger, the smaller the cells
BLOCK_VECTORS = 1024
SMALL_GROUP = 4
MIX = np.uint64(0x9E3779B97F4A7C15)


def _shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin: two entries of +-1, or all +-1/2
    with an even number of minuses."""
    whole = [(i, a, j, b) for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    out = np.zeros((240, 8))
    for row, (i, a, j, b) in zip(out, whole):
        row[i], row[j] = a, b
    out[112:] = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return out


AROUND = _shortest_vectors()


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole entries and an even sum."""
    point = np.rint(x)
    off = x - point
    row, worst = np.arange(len(x)), np.abs(off).argmax(1)
    step = np.where(off[row, worst] >= 0, 1.0, -1.0)
    point[row, worst] += np.where(point.sum(1) % 2 != 0, step, 0.0)
    return point


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: entries all whole or all halves."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


@lru_cache(maxsize=4)
def _projections(dimensions: int) -> np.ndarray:
    return np.random.default_rng(8).normal(0, SCALE, (TABLES, BLOCKS, dimensions, 8))


def _codes(points: np.ndarray) -> np.ndarray:
    """64-bit hashes of lattice points."""
    code = np.full(points.shape[:-1], 1, np.uint64)
    for entry in np.moveaxis((2 * points).astype(np.int64).astype(np.uint64), -1, 0):
        code = (code ^ entry) * MIX
        code ^= code >> np.uint64(29)
    return code


def home_cells(unit: np.ndarray) -> np.ndarray:
    """The hash of each unit vector's own cell in the first table."""
    name = np.full(len(unit), unit.shape[1], np.uint64)
    for projection in _projections(unit.shape[1])[0]:
        name = name * MIX + _codes(nearest_points(unit @ projection))
    return name.view(np.int64)


def listed_cells(unit: np.ndarray) -> np.ndarray:
    """Hashes of the cells that list each unit vector: in every table its own, and for
    each of the points that name it the cell with the next nearest point in its place."""
    out = []
    for table, projections in enumerate(_projections(unit.shape[1])):
        own, swaps = np.full(len(unit), unit.shape[1] * 1000 + table, np.uint64), []
        for block, projection in enumerate(projections):
            x = unit @ projection
            home = nearest_points(x)
            weight = MIX ** np.uint64(block + 1)
            here = _codes(home) * weight
            own += here
            swaps.append(_codes(home + AROUND[((x - home) @ AROUND.T).argmax(1)]) * weight - here)
        out += [own, *(own + swap for swap in swaps)]
    return np.stack(out, 1).view(np.int64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Directions of vectors. Their largest entry is taken out first, as the squares of
    very large or small numbers don't fit a double."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, unit vectors) of the vectors that have a direction, by their length."""
    lengths = np.array(vectors.value_lengths().fill_null(0))
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = _matrix(vectors.take(pa.array(rows)))
        sound = np.isfinite(matrix).all(1) & (matrix != 0).any(1)
        if sound.any():
            yield rows[sound], _unit(matrix[sound])


# ---------------------------------------------------------------------------
# Bundles


def _with_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        home, known = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, bool)
        for rows, unit in _by_length(batch.column("vector")):
            home[rows], known[rows] = home_cells(unit), True
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, mask=~known)], ["vec_id", "vector", "home"])


def bundle(ids: np.ndarray, unit: np.ndarray, home: np.ndarray, widest: float) -> tuple[np.ndarray, ...]:
    """(bundle, size, radius, middle) of vectors in order of their home cell.

    A bundle is named by its least id, and its middle stands at the first of its rows;
    the others have size 0. Vectors further than ``widest`` from the middle of their
    cell stay alone.
    """
    n = len(ids)
    start = np.flatnonzero(np.r_[True, home[1:] != home[:-1]])
    cell = np.repeat(np.arange(len(start)), np.diff(np.r_[start, n]))
    middle = np.add.reduceat(unit, start)
    norm = np.linalg.norm(middle, axis=1, keepdims=True)
    middle = (middle / np.where(norm > 0, norm, 1)).astype(np.float32)
    direction = _unit(np.where(norm > 0, middle, 1.0).astype(float))
    apart = np.arccos(np.clip((unit * direction[cell]).sum(1), -1, 1))
    inside = apart < widest
    size = np.bincount(cell[inside], minlength=len(start))
    inside &= size[cell] > 1
    names, sizes, radius, middles = ids.copy(), np.ones(n, np.int64), np.zeros(n), unit.astype(np.float32)
    rows = np.flatnonzero(inside)
    if len(rows):
        first = np.flatnonzero(np.r_[True, cell[rows][1:] != cell[rows][:-1]])
        count = np.diff(np.r_[first, len(rows)])
        names[rows] = np.repeat(np.minimum.reduceat(ids[rows], first), count)
        sizes[rows] = 0
        lead = rows[first]
        sizes[lead], radius[lead] = count, np.maximum.reduceat(apart[rows], first)
        middles[lead] = middle[cell[lead]]
    return names, sizes, radius, middles


BUNDLED = "vec_id long, vector array<double>, bundle long, size long, radius double, middle array<float>, cells array<long>"


def _bundled(least_cosine: float):
    widest = np.arccos(least_cosine) / 2 - 1e-7  # any two vectors of a bundle are linked

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            ids, home = batch.column("vec_id"), batch.column("home").fill_null(0).to_numpy()
            number = ids.fill_null(0).to_numpy()
            names, sizes, radius = number.copy(), np.zeros(n, np.int64), np.zeros(n)
            middles, cells = [None] * n, [None] * n
            for rows, unit in _by_length(batch.column("vector")):
                names[rows], sizes[rows], radius[rows], middle = bundle(number[rows], unit, home[rows], widest)
                lead = np.flatnonzero(sizes[rows])
                exact = sizes[rows][lead] == 1  # a lone vector is compared as it is
                listed = listed_cells(np.where(exact[:, None], unit[lead], _unit(middle[lead].astype(float))))
                for row, alone, m, c in zip(rows[lead], exact, middle[lead], listed):
                    middles[row], cells[row] = None if alone else m, c
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column("vector"), pa.array(names), pa.array(sizes), pa.array(radius),
                 pa.array(middles, pa.list_(pa.float32())), pa.array(cells, pa.list_(pa.int64()))],
                [c.split(" ")[0] for c in BUNDLED.split(", ")])

    return run


# ---------------------------------------------------------------------------
# Comparing the middles listed under one cell


def _listed_earlier(a: np.ndarray, b: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Whether rows of cells share one with a lesser hash than ``cell``."""
    return ((a[:, :, None] == b[:, None, :]).any(2) & (a < cell[:, None])).any(1)


def _relation(cosine: np.ndarray, reach: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(all linked, perhaps some linked) of bundles whose radii add up to ``reach``."""
    angle, most = np.arccos(np.clip(cosine, -1, 1)), np.arccos(least_cosine)
    every = np.where(reach == 0, cosine >= least_cosine, angle + reach < most - 1e-7)
    return every, ~every & (reach > 0) & (angle - reach < most + 1e-7)


def _compare_group(rows: dict[str, np.ndarray], cross: bool, least_cosine: float) -> tuple[np.ndarray, ...]:
    """Links of each row's vectors to others of the group, the least row it is joined
    with, and the pairs of rows that are to be compared vector by vector."""
    unit, cells, cell = rows["unit"], rows["cells"], rows["cell"][0]
    every, some = _relation(unit @ unit.T, rows["radius"][:, None] + rows["radius"], least_cosine)
    earlier = np.where(cells < cell, cells, cell)
    codes, count = np.unique(earlier, return_counts=True)
    shared = codes[(count > 1) & (codes < cell)]
    if len(shared):
        held = np.zeros((len(cells), len(shared)), np.float32)
        at = np.minimum(np.searchsorted(shared, earlier), len(shared) - 1)
        r, c = np.nonzero(shared[at] == earlier)
        held[r, at[r, c]] = 1
        fresh = held @ held.T == 0
        every, some = every & fresh, some & fresh
    apart = rows["side"][:, None] != rows["side"] if cross else ~np.eye(len(cells), dtype=bool)
    every, some = every & apart, some & apart
    label = np.arange(len(cells))
    while True:
        least = np.minimum(label, np.where(every, label, len(label)).min(1))
        if (least == label).all():
            break
        label = least
    return every @ rows["size"], label, *np.nonzero(np.triu(some))


def _compare(least_cosine: float):
    def grouped(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in
                ("cell", "one", "other", "side", "bundle", "size", "radius")}
        rows["unit"], rows["cells"] = np.zeros((batch.num_rows, 0)), _matrix_of_longs(batch.column("cells"))
        middle = batch.column("middle")
        change = np.zeros(batch.num_rows, bool)
        for c in ("cell", "one", "other"):
            change[1:] |= rows[c][1:] != rows[c][:-1]
        change[0] = True
        start = np.flatnonzero(change)
        count = np.diff(np.r_[start, batch.num_rows])
        lengths = np.array(middle.value_lengths())
        unit = np.zeros((batch.num_rows, lengths.max()))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            unit[at, :length] = _unit(_matrix(middle.take(pa.array(at))))
        rows["unit"] = unit
        out = []  # (bundle, other, links, open)

        def add(a, b, links, is_open):
            out.append((a, b, links, np.full(len(a), is_open)))

        for n in range(2, SMALL_GROUP + 1):  # all small groups of one size at once
            for i, j in combinations(range(n), 2):
                a, b = start[count == n] + i, start[count == n] + j
                keep = (rows["one"][a] == rows["other"][a]) | (rows["side"][a] != rows["side"][b])
                a, b = a[keep], b[keep]
                every, some = _relation((unit[a] * unit[b]).sum(1), rows["radius"][a] + rows["radius"][b], least_cosine)
                fresh = every | some
                a, b, every = a[fresh], b[fresh], every[fresh]
                fresh = ~_listed_earlier(rows["cells"][a], rows["cells"][b], rows["cell"][a])
                a, b, every = a[fresh], b[fresh], every[fresh]
                name = rows["bundle"]
                add(name[a[every]], name[b[every]], rows["size"][b[every]], False)
                add(name[b[every]], name[a[every]], rows["size"][a[every]], False)
                add(name[a[~every]], name[b[~every]], np.zeros((~every).sum(), np.int64), True)
        for s, n in zip(start[count > SMALL_GROUP], count[count > SMALL_GROUP]):
            group = {c: v[s:s + n] for c, v in rows.items()}
            links, label, i, j = _compare_group(group, group["one"][0] != group["other"][0], least_cosine)
            name, some = group["bundle"], links > 0
            add(name[some], name[label][some], links[some], False)
            add(name[i], name[j], np.zeros(len(i), np.int64), True)
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "links", "open"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if held is not None:
                batch = pa.concat_batches([held, batch])
            keys = [batch.column(c).to_numpy() for c in ("cell", "one", "other")]
            same = np.all([k == k[-1] for k in keys], axis=0)
            last = int(np.flatnonzero(~same).max(initial=-1)) + 1  # the last group may go on in the next batch
            if last:
                yield grouped(batch.slice(0, last))
            held = batch.slice(last)
        if held is not None and held.num_rows:
            yield grouped(held)

    return run


def _matrix_of_longs(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


# ---------------------------------------------------------------------------


def _open_pairs(members: DataFrame, pairs: DataFrame, least_cosine: float) -> DataFrame:
    """(vec_id, links, a, b) of vectors in pairs of bundles of which some are linked."""
    def side(name: str) -> DataFrame:
        joined = pairs.join(members, F.col(name) == F.col("bundle"))
        return joined.select(*[F.col(c).alias(f"{name}_{c}") for c in ("a", "b", "vec_id", "vector")])

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"vec_id": [], "links": [], "a": [], "b": []})
        one, two = _unit(np.array(left["a_vector"].tolist())), _unit(np.array(right["b_vector"].tolist()))
        linked = one @ two.T >= least_cosine
        out = pd.DataFrame({"vec_id": np.r_[left["a_vec_id"], right["b_vec_id"]],
                            "links": np.r_[linked.sum(1), linked.sum(0)]})
        return out[out["links"] > 0].assign(a=left["a_a"].iloc[0], b=left["a_b"].iloc[0])

    return side("a").groupBy("a_a", "a_b").cogroup(side("b").groupBy("b_a", "b_b")).applyInPandas(
        compared, "vec_id long, links long, a long, b long")


def vector_groups(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and group of every row (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``n_links`` (other vectors found with a cosine of at least
    ``least_cosine``), ``component_id`` (the least vec_id reachable over links, itself
    included) and ``kept`` (whether that is the vector itself). A vector that is NULL,
    empty or zero, or that holds a NULL or a number that isn't finite, is linked with
    nothing, and so are vectors of different lengths. ``vec_id`` must be unique: rows
    that repeat one are taken for one vector.
    """
    numbers = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    homes = numbers.mapInArrow(_with_home, "vec_id long, vector array<double>, home long")
    # By range, so that a cell of any size is dealt to several tasks.
    sorted_homes = homes.repartitionByRange("home", "vec_id").sortWithinPartitions("home", "vec_id")
    bundled = materialize(sorted_homes.mapInArrow(_bundled(least_cosine), BUNDLED), "vector-bundles")

    middles = bundled.filter("size > 0")
    listed = middles.select(F.explode("cells").alias("cell"))
    crowded = materialize(listed.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1"), "crowded-cells")
    crowded = crowded.withColumnRenamed("cell", "crowded")
    rows = middles.select("bundle", "size", "radius", F.coalesce("middle", "vector").alias("middle"), "cells",
                          F.explode("cells").alias("cell")).join(sized(crowded), F.col("cell") == F.col("crowded"))
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS).cast("int")
    rows = rows.withColumn("side", F.when(F.col("n") > BLOCK_VECTORS, F.pmod(F.xxhash64("bundle"), blocks)).otherwise(0)
                           .cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.select("cell", F.least("side", "with").alias("one"), F.greatest("side", "with").alias("other"), "side",
                       "bundle", "size", "radius", "middle", "cells")
    key = ["cell", "one", "other"]
    found = materialize(rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _compare(least_cosine), "a long, b long, links long, open boolean"), "linked-bundles")

    pairs = found.filter("open").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = found.filter("NOT open")
    edges, per_vector = links.select("a", "b"), None
    if not pairs.isEmpty():
        per_vector = materialize(_open_pairs(bundled.select("vec_id", "vector", "bundle"), pairs, least_cosine), "open-bundles")
        edges = edges.union(per_vector.select("a", "b"))
    groups = connected_components(edges).select("node", F.lit(0).cast("long").alias("links"), "component")
    per_bundle = links.select(F.col("a").alias("node"), "links", F.lit(None).cast("long").alias("component")).union(
        middles.filter("size > 1").select("bundle", F.col("size") - 1, F.lit(None).cast("long"))).union(groups).groupBy(
        "node").agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    out = bundled.select("vec_id", "bundle").join(per_bundle, F.col("bundle") == F.col("node"), "left")
    total = F.coalesce("links", F.lit(0))
    if per_vector is not None:
        own = per_vector.groupBy(F.col("vec_id").alias("v")).agg(F.sum("links").alias("own"))
        out = out.join(own, F.col("vec_id") == F.col("v"), "left")
        total = total + F.coalesce("own", F.lit(0))
    component = F.coalesce("component", "bundle")
    return out.select("vec_id", total.alias("n_links"), component.alias("component_id"),
                      (F.col("vec_id") == component).alias("kept"))
