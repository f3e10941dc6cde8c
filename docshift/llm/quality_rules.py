"""Rule-based quality filter whose thresholds follow the data.

Fixed cutoffs such as "at most 0.1 symbols per word" reject whole sources
that are merely different. Here every measure of a text is compared with what
is usual in the same language and source. The usual values come from KLL
quantile sketches: small, mergeable summaries that each task builds over its
own rows, so no group is ever gathered in one place, however large it is.
Everything runs as built-in column functions.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.sources.sinks import materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a window that counts as repeated when found twice


@dataclasses.dataclass(frozen=True)
class Fence:
    """How far a measure may lie from the middle half of its group.

    A text is out when its measure lies more than ``reach`` spreads beyond the
    quartiles. The spread is the distance between the quartiles, and at least
    ``least``, so that a group of nearly equal texts keeps its small variations.
    """

    measure: str
    least: float
    low: bool = False
    reach: float = 3.0


FENCES = (
    Fence("symbols_per_word", 0.05),
    Fence("duplicate_line_share", 0.15),
    Fence("repeated_word_share", 0.1),
    Fence("mean_word_length", 1.0, low=True),
)


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, not once per use."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """Words lying in windows of ``size`` words that occur at least twice.

    Windows are compared by a 64-bit hash. Positions are only worked out for
    texts that hold a repeated window at all.
    """

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - size),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda a, b: F.coalesce(F.get(s, a)["h"] == F.get(s, b)["h"], F.lit(False))
            return F.array_sort(F.transform(
                F.filter(F.sequence(F.lit(0), F.size(s) - 1),
                         lambda j: same(j, j - 1) | same(j, j + 1)),
                lambda j: F.get(s, j)["i"]))

        # Each window adds its words up to the start of the next repeated one.
        return _bound(_bound(ordered, starts), lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.size(p)),
                       lambda a, b: F.least(F.lit(size), F.coalesce(b - a, F.lit(size)))),
            F.lit(0), lambda total, n: total + n))

    counted = _bound(_bound(F.transform(words, lambda w: F.xxhash64(w)), windows),
                     lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) <= size, 0).otherwise(counted)


def text_counts(text: Column) -> Column:
    """Struct of the basic counts of a text; a NULL text counts as empty."""

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
        words = F.array_remove(F.split(t, SPACES), "")
        return F.struct(
            F.length(t).alias("n_chars"),
            (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _bound(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup"))).alias("lines"),
            _bound(words, lambda w: F.struct(
                F.size(w).cast("long").alias("n"),
                F.length(F.array_join(w, "")).cast("long").alias("n_chars"),
                repeated_window_words(w).cast("long").alias("n_repeat"))).alias("words"))

    return _bound(F.coalesce(text, F.lit("")), counts)


def measured(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``row`` (its columns, or those of ``carry``), ``lang``, ``source``, the
    basic counts, the measures of ``FENCES`` and ``base_failed``.

    A text fails outright with fewer than 20 words, or when repeated windows
    hold over 30 % of its words.
    """
    c = docs.select(F.struct(*(carry or docs.columns)).alias("row"), F.col("lang").alias("lang"),
                    F.col("source").alias("source"), text_counts(F.col("text")).alias("c"))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return (
        c.select("row", "lang", "source", F.col("c.words.n").alias("n_words"), F.col("c.words.n_chars").alias("word_chars"),
                 F.col("c.n_symbols").alias("n_symbols"), F.col("c.lines.n_dup").alias("n_dup_lines"),
                 F.col("c.words.n_repeat").alias("n_repeat_words"), F.col("c.lines.n").alias("n_lines"))
        .withColumns({
            "symbols_per_word": F.col("n_symbols") / words,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeated_word_share": F.col("n_repeat_words") / words,
            "mean_word_length": F.col("word_chars") / words,
            "base_failed": (F.col("n_words") < 20)
            | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        })
    )


def thresholds(rows: DataFrame, fences: tuple[Fence, ...] = FENCES, even_rows: int = 200) -> DataFrame:
    """Limits of every measure per language and source.

    Texts that fail outright don't shape the limits. The quartiles of a group are
    blended with those of its language. The group's weight grows smoothly with its
    size: both count the same at ``even_rows`` texts.
    """
    sound = rows.filter(~F.col("base_failed"))
    sketches = sound.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(f.measure).alias(f.measure) for f in fences])
    by_language = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(f.measure).alias(f"all_{f.measure}") for f in fences])
    both = sketches.join(by_language, F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = []
    weight = F.col("n") / (F.col("n") + even_rows)
    for f in fences:
        q1, q3 = (weight * F.kll_sketch_get_quantile_double(f.measure, F.lit(q))
                  + (1 - weight) * F.kll_sketch_get_quantile_double(f"all_{f.measure}", F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(q3 - q1, F.lit(f.least)) * f.reach
        limits += [(q3 + reach).alias(f"most_{f.measure}")]
        limits += [(q1 - reach).alias(f"least_{f.measure}")] if f.low else []
    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judge(docs: DataFrame, carry: list[str] | None = None,
          fences: tuple[Fence, ...] = FENCES) -> DataFrame:
    """Measures of every document with ``kept``, the verdict of all rules.

    ``docs`` has columns ``text``, ``lang`` and ``source``; its columns, or only
    those of ``carry``, are returned in the struct ``row``, so no name can clash. NULL languages and
    sources form groups of their own. A row that repeats is judged like its
    first copy, and an empty table gives an empty result. The measures are
    written once to the shared folder, as the thresholds need them first.
    """
    rows = materialize(measured(docs, carry), "text-measures")
    limits = thresholds(rows, fences)
    joined = rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                       & F.col("source").eqNullSafe(F.col("of_source")), "left")
    usual = F.lit(True)
    for f in fences:
        usual &= F.coalesce(F.col(f.measure) <= F.col(f"most_{f.measure}"), F.lit(True))
        if f.low:
            usual &= F.coalesce(F.col(f.measure) >= F.col(f"least_{f.measure}"), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & usual).select(*rows.columns, "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return judge(docs).filter("kept").select("row.*")
