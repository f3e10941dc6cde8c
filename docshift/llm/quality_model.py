"""A factorisation machine that scores how good a text is.

The model sees hashed words and measures of a text's structure. Besides a weight
for each it learns a short vector, and the product of two vectors is the weight of
two features that occur together. All pairs are summed in linear time, as half the
square of the sum less the sum of the squares. It is fitted on a bounded sample of
labelled documents and then scores every document where it lies.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshift.llm.text import portions, text_array, word_hashes

BUCKETS = 1 << 12  # for hashed words
SAMPLE = 8_000  # labelled documents to fit on, at most
RANK = 6
CLASSES = ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:!?'\"()-", "#*$%&|<>{}[]=_/\\@~^+", "\n", "!", "|")
MEASURES = len(CLASSES) + 6
COLUMNS = BUCKETS + MEASURES


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of a batch of texts in compressed rows: starts, columns, values.

    Word buckets hold the square root of their share of the text's words. The
    measures are shares of kinds of characters and of distinct and most frequent
    words, the mean length of words, and the logarithm of their number.
    """
    texts = text_array(column)
    words, starts = word_hashes(column)
    size = np.diff(starts)
    n = np.maximum(size, 1)
    doc = np.repeat(np.arange(len(size)), size)
    shift = np.uint64(20)
    key, count = np.unique(doc * (1 << 44) + (words >> shift).astype(np.int64), return_counts=True)
    of = key >> 44
    distinct = np.bincount(of, minlength=len(size))
    top = np.zeros(len(size))
    np.maximum.at(top, of, count)
    bucket, which = np.unique(of * BUCKETS + key % BUCKETS, return_inverse=True)
    weight = np.bincount(which, weights=count)

    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    length = np.maximum(np.diff(offsets), 1)

    def share(chosen: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(chosen[data], dtype=np.int64)])
        return np.diff(upto[offsets - offsets[0]]) / length

    tables = [np.isin(np.arange(256), np.frombuffer(c.encode(), np.uint8)) for c in CLASSES]
    dense = np.column_stack([
        *[np.sqrt(share(t)) * 3 for t in tables], np.log1p(size) / 5, distinct / n, top / n,
        np.minimum(pc.binary_length(texts).to_numpy(zero_copy_only=False) / n, 20) / 10,
        size < 20, np.ones(len(size))])
    rows = np.concatenate([bucket // BUCKETS, np.repeat(np.arange(len(size)), MEASURES)])
    columns = np.concatenate([bucket % BUCKETS, np.tile(np.arange(BUCKETS, COLUMNS), len(size))])
    values = np.concatenate([np.sqrt(weight / n[bucket // BUCKETS]), dense.ravel()])
    order = np.argsort(rows, kind="stable")
    begin = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(size)))])
    return begin, columns[order].astype(np.int32), values[order].astype(np.float32)


@dataclasses.dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray  # a row of RANK numbers per feature

    def _sums(self, begin, columns, values) -> tuple[np.ndarray, np.ndarray]:
        """The linear part, and per row the sum of value times vector."""
        scaled = self.vectors[columns] * values[:, None]
        total = np.add.reduceat(scaled, begin[:-1])
        squares = np.add.reduceat((scaled ** 2).sum(1), begin[:-1])
        linear = np.add.reduceat(self.weights[columns] * values, begin[:-1])
        return self.bias + linear + ((total ** 2).sum(1) - squares) / 2, total

    def score(self, begin, columns, values) -> np.ndarray:
        """Probability of a good text for each row of features."""
        return 1 / (1 + np.exp(-self._sums(begin, columns, values)[0])) if len(begin) > 1 else np.zeros(0)

    @classmethod
    def fit(cls, begin, columns, values, labels: np.ndarray, epochs: int = 30, batch: int = 256,
            rate: float = 0.01, decay: float = 1e-5) -> FactorisationMachine:
        """Minimise the logistic loss by Adam steps over small batches.

        With one kind of label or none the score is the share of good labels.
        """
        good = (labels.sum() + 1) / (len(labels) + 2)
        rng = np.random.default_rng(3)
        model = cls(float(np.log(good / (1 - good))), np.zeros(COLUMNS), rng.normal(0, 0.02, (COLUMNS, RANK)))
        if len(np.unique(labels)) < 2:
            model.vectors[:] = 0
            return model
        theta = np.column_stack([model.weights, model.vectors])
        mean, spread, step = np.zeros_like(theta), np.zeros_like(theta), 0
        size = np.diff(begin)
        for epoch in range(epochs):
            order = rng.permutation(len(labels))
            for k in range(0, len(order), batch):
                rows = order[k:k + batch]
                ends = np.cumsum(size[rows])
                pick = np.repeat(begin[rows] - ends + size[rows], size[rows]) + np.arange(ends[-1])
                c, x = columns[pick], values[pick].astype(float)
                model.weights, model.vectors = theta[:, 0], theta[:, 1:]
                z, total = model._sums(np.concatenate([[0], ends]), c, x)
                error = np.repeat((1 / (1 + np.exp(-z)) - labels[rows]) / len(rows), size[rows]) * x
                slope = np.column_stack([error, error[:, None] * (
                    np.repeat(total, size[rows], axis=0) - model.vectors[c] * x[:, None])])
                gradient = decay * theta
                for f in range(theta.shape[1]):
                    gradient[:, f] += np.bincount(c, weights=slope[:, f], minlength=COLUMNS)
                step += 1
                mean = 0.9 * mean + 0.1 * gradient
                spread = 0.99 * spread + 0.01 * gradient ** 2
                pace = rate * (1 - epoch / epochs)
                theta = theta - pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        model.weights, model.vectors = theta[:, 0].copy(), theta[:, 1:].copy()
        return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1); rows where one is NULL are
    ignored. Only the features of the sample come to the driver.
    """
    chosen = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(sample))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            begin, columns, values = features(batch.column("text"))
            at = pa.array(begin, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), pa.ListArray.from_arrays(at, pa.array(columns)),
                 pa.ListArray.from_arrays(at, pa.array(values))], ["quality", "columns", "values"])

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
             .mapInArrow(rows, "quality int, columns array<int>, values array<float>").toArrow())
    size = pc.list_value_length(found.column("columns")).to_numpy()
    flat = [pc.list_flatten(found.column(c)).to_numpy() for c in ("columns", "values")]
    return FactorisationMachine.fit(np.concatenate([[0], np.cumsum(size)]).astype(np.int64), *flat,
                                    found.column("quality").to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """All columns of ``docs`` with ``score``, which replaces one of that name.

    The score is the probability, from 0 to 1, that the text would be labelled as
    good. NULL and empty texts are scored by their structure alone.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 4 << 20):
            score = model.score(*features(batch.column("text")))
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(score, pa.float64())})

    plain = docs.drop("score")
    return plain.mapInArrow(scored, StructType(list(plain.schema)).add("score", "double"))
