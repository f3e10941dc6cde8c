"""Master data of both systems, one row per version, by (system, kind).

Masters are small compared with the receipts, but "small" is checked, not
assumed: the row count of every (system, kind) is taken once per run with a
single aggregate over the master table, and a master is broadcast to the
fact side only when its count is under the configured bound. Above it the
join is left to the planner (sort-merge with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEGACY, TARGET = "LEGACY", "TARGET"


class Masters:
    def __init__(self, ref_codes: DataFrame, broadcast_rows: int):
        self.ref_codes = ref_codes
        self.broadcast_rows = broadcast_rows
        self._counts: dict[tuple[str, str], int] | None = None

    def kind(self, system: str, kind: str) -> DataFrame:
        rc = self.ref_codes
        return rc.filter((rc["system"] == system) & (rc["kind"] == kind))

    def legacy(self, kind: str) -> DataFrame:
        return self.kind(LEGACY, kind)

    def target(self, kind: str) -> DataFrame:
        return self.kind(TARGET, kind)

    def legacy_version(self, kind: str, *fields: str) -> DataFrame:
        """One row per ``ref_id`` of a legacy master, from its newest version
        (the highest row id), so that a lookup never repeats a row."""
        newest = F.max(F.struct("row_id", *fields)).alias("version")
        return self.legacy(kind).groupBy("ref_id").agg(newest).select(
            "ref_id", *[F.col(f"version.{f}").alias(f) for f in fields])

    def counts(self) -> dict[tuple[str, str], int]:
        if self._counts is None:
            rows = self.ref_codes.groupBy("system", "kind").count().collect()
            self._counts = {(r["system"], r["kind"]): r["count"] for r in rows}
        return self._counts

    def small(self, system: str, *kinds: str) -> bool:
        """True when every named master fits under the broadcast bound."""
        c = self.counts()
        return sum(c.get((system, k), 0) for k in kinds) <= self.broadcast_rows

    def hint(self, df: DataFrame, system: str, *kinds: str) -> DataFrame:
        """``df`` (derived from the named masters) marked for broadcast when
        the masters' checked size allows it."""
        return F.broadcast(df) if self.small(system, *kinds) else df


def chosen_people(people: DataFrame, excluded_type: int) -> DataFrame:
    """One row per legacy person: the version that sorts first by
    (excluded type last, number code, name, row id).

    Written as a grouped ``min`` of a struct rather than a window, so the
    aggregate combines map-side and a person with very many versions costs
    no more than one with a single version.
    """
    is_excluded = F.coalesce(F.col("type_id") == F.lit(excluded_type), F.lit(False))
    best = F.min(
        F.struct(
            is_excluded.alias("excluded"),
            F.col("code").isNull().alias("code_null"),
            F.col("code").alias("code"),
            F.col("name").isNull().alias("name_null"),
            F.col("name").alias("name"),
            F.col("row_id").alias("row_id"),
            F.col("type_id").alias("type_id"),
            F.col("number").alias("number"),
        )
    )
    return people.groupBy(F.col("ref_id").alias("person_id")).agg(best.alias("p")).select(
        "person_id",
        F.col("p.type_id").alias("person_type_id"),
        F.col("p.code").alias("person_code"),
        F.col("p.number").alias("person_number"),
        F.col("p.name").alias("person_name"),
    )


def person_kept(person_type: Column, excluded_type: int) -> Column:
    """No person, an unknown person or a NULL type is kept; only the
    excluded type is dropped."""
    return person_type.isNull() | (person_type != F.lit(excluded_type))
