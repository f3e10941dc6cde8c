"""Blocking listed URLs, with exceptions and further blocks by rule.

The list of URLs may be long, so most URLs should never be joined with it. A
blocked Bloom filter, one 64-bit word per block with all bits of a URL in the same
word, is a small table built with a grouped ``bit_or``. Joining it by block passes
all listed URLs and few others; these are then joined with the list itself, which
removes the false hits. Everything runs as built-in column functions.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.sources.sinks import materialize

BITS = 5  # set per URL
URLS_PER_WORD = 4
MOST_WORDS = 1 << 20  # 16 MB: beyond it the filter passes more, never less
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclasses.dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains and all paths with a beginning."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """The part between :// and the next /, ? or #, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.`` or ``m.``,
    port, query, fragment, ``.html`` or closing slash."""
    host = F.regexp_replace(host_of(url), r"^(?:www\.|m\.)+|:\d*$", "")
    return F.concat(host, F.regexp_replace(path_of(url), r"(?:\.html?)?/*$", ""))


def _block(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _bits(key: Column) -> Column:
    """A word with the bits of a key, from another hash than its block."""
    h = F.xxhash64(key, F.lit("bits"))
    out = F.lit(0).cast("long")
    for k in range(BITS):
        place = F.shiftrightunsigned(h, 6 * k).bitwiseAND(63).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return out


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """All columns of ``pages`` with host, path, rule and verdict.

    ``listed`` has a column ``url``; pages are blocked if the list has their URL in
    any spelling. The longest rule that fits a page overrides the list. Of equally
    long rules the alphabetically last wins. A URL that is NULL or has no ``://``
    has an empty host and path, fits no rule and is never listed, so it is
    allowed. The four columns replace others of the same names.
    """
    names = ["host", "path", "rule", "verdict"]
    keys = materialize(listed.select(canonical(F.col("url")).alias("listed_url"))
                       .filter("listed_url <> ''").distinct(), "listed-urls")
    words = min(keys.count() // URLS_PER_WORD + 1, MOST_WORDS)
    bloom = keys.groupBy(_block(F.col("listed_url"), words).alias("block")).agg(
        F.bit_or(_bits(F.col("listed_url"))).alias("word"))

    row = pages.select(F.struct(*[c for c in pages.columns if c not in names]).alias("row"),
                       host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                       canonical(F.col("url")).alias("key"))
    fits = [F.when((F.concat(F.lit("."), F.col("host")).endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    row = row.withColumn("best", F.array_max(F.array(*fits, none)))
    bits = _bits(F.col("key"))
    probed = row.join(F.broadcast(bloom), _block(F.col("key"), words) == F.col("block"), "left").withColumn(
        "possible", F.col("best").isNull() & (F.col("key") != "")
        & F.coalesce(F.col("word").bitwiseAND(bits) == bits, F.lit(False)))
    hits = probed.filter("possible").join(keys, F.col("key") == F.col("listed_url"), "left").withColumn(
        "found", F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow"))
    rest = probed.filter("NOT possible").withColumn("found", F.lit("allow"))
    columns = ["row.*", "host", "path", F.col("best.rule").alias("rule"),
               F.coalesce("best.verdict", "found").alias("verdict")]
    return hits.select(*columns).unionByName(rest.select(*columns))
