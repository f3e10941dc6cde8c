"""Run constants: conversion user, operating unit, ledger, organizations and
open periods.

They are resolved once per run from the target masters with a few one-row
aggregates and then used as literals, so no per-row lookup repeats them
(the period checks in particular apply to every document alike).
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.config import RunConfig
from docshift.functions.columns import active_on
from docshift.operators.masters import Masters
from docshift.operators.resolve import AMBIGUOUS, MISSING, RESOLVED


def as_of_col(cfg: RunConfig) -> Column:
    """The run instant as a zone-less timestamp literal."""
    return F.lit(cfg.as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_of_day(cfg: RunConfig) -> Column:
    return F.to_date(as_of_col(cfg))


def _outcome(n: Column) -> Column:
    return F.when(n == 1, F.lit(RESOLVED)).when(n == 0, F.lit(MISSING)).otherwise(F.lit(AMBIGUOUS))


def _unique(cond: Column, value: Column, prefix: str) -> list[Column]:
    """Count of qualifying rows, and the value when exactly one qualifies."""
    n = F.count_if(cond)
    return [
        n.alias(f"{prefix}_n"),
        F.when(n == 1, F.min(F.when(cond, value))).alias(f"{prefix}_id"),
    ]


def user_lookup(masters: Masters, cfg: RunConfig) -> DataFrame:
    """The conversion user by exact name and by name ignoring case."""
    u = masters.target("USER")
    active = active_on(u["start_date"], u["end_date"], as_of_col(cfg))
    exact = active & (u["name"] == F.lit(cfg.user_name))
    any_case = active & (F.upper(u["name"]) == F.lit(cfg.user_name.upper()))
    agg = u.agg(*_unique(exact, u["ref_id"], "exact"), *_unique(any_case, u["ref_id"], "any_case"))
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("exact").alias("variant"), F.col("exact_id").alias("user_id"),
                         _outcome(F.col("exact_n")).alias("outcome")),
                F.struct(F.lit("any_case").alias("variant"), F.col("any_case_id").alias("user_id"),
                         _outcome(F.col("any_case_n")).alias("outcome")),
            )
        )
    )


def operating_unit_lookup(masters: Masters, cfg: RunConfig) -> DataFrame:
    """The run's operating unit, by exact name, active on the run date."""
    ou = masters.target("OPERATING_UNIT")
    cond = (ou["name"] == F.lit(cfg.unit_name)) & active_on(
        ou["start_date"], ou["end_date"], as_of_col(cfg)
    )
    n = F.count_if(cond)
    return ou.agg(
        F.lit(cfg.unit_name).alias("unit_name"),
        F.when(n == 1, F.min(F.when(cond, ou["ref_id"]))).alias("unit_id"),
        F.when(n == 1, F.min(F.when(cond, ou["parent_id"]))).alias("ledger_id"),
        _outcome(n).alias("outcome"),
    )


def organization_lookup(masters: Masters, cfg: RunConfig, unit_id: int | None) -> DataFrame:
    """Each organization code resolved within the operating unit; disabled
    on or after the run date still counts (the bound is inclusive)."""
    org = masters.target("ORGANIZATION")
    codes = org.filter(org["code"].isNotNull()).select("code").distinct()
    qualifying = org.filter(
        (org["parent_id"] == F.lit(unit_id))
        & (org["end_date"].isNull() | (org["end_date"] >= as_of_col(cfg)))
    ).groupBy(F.col("code").alias("q_code")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ref_id").alias("q_id")
    )
    joined = codes.join(qualifying, codes["code"] == qualifying["q_code"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.select(
        "code",
        F.when(n == 1, F.col("q_id")).alias("organization_id"),
        _outcome(n).alias("outcome"),
    )


def context_row(masters: Masters, cfg: RunConfig) -> DataFrame:
    """One row of run constants; each is NULL unless exactly one row qualifies."""
    rc = masters.ref_codes.filter(masters.ref_codes["system"] == "TARGET")
    kind, name, code = rc["kind"], rc["name"], rc["code"]
    now = as_of_col(cfg)
    user = (kind == "USER") & (name == F.lit(cfg.user_name)) & active_on(
        rc["start_date"], rc["end_date"], now
    )
    unit = (kind == "OPERATING_UNIT") & (name == F.lit(cfg.unit_name)) & active_on(
        rc["start_date"], rc["end_date"], now
    )
    org = (kind == "ORGANIZATION") & (F.upper(code) == F.lit(cfg.org_code.upper()))
    cset = (kind == "CATEGORY_SET") & (name == F.lit(cfg.set_name))
    app = (kind == "APPLICATION") & (code == F.lit(cfg.purchasing_application))
    agg = rc.agg(
        *_unique(user, rc["ref_id"], "user"),
        *_unique(unit, rc["ref_id"], "unit"),
        *_unique(unit, rc["parent_id"], "ledger"),
        *_unique(org, rc["ref_id"], "org"),
        *_unique(cset, rc["parent_id"], "cset"),
        *_unique(app, rc["ref_id"], "app"),
    )
    caller = F.lit(cfg.caller_user_id).cast("bigint")
    return agg.select(
        F.coalesce(F.col("user_id"), caller).alias("user_id"),
        F.col("unit_id"),
        F.col("ledger_id"),
        F.col("org_id").alias("inventory_org_id"),
        F.col("cset_id").alias("default_category_id"),
        F.col("app_id").alias("purchasing_app_id"),
    )


def purchasing_periods(masters: Masters, cfg: RunConfig, ledger_id: int | None,
                       app_id: int | None) -> DataFrame:
    """Open purchasing periods of the ledger containing the run day; the
    period's end day itself is outside it."""
    p = masters.target("PERIOD")
    day = as_of_day(cfg).cast("timestamp_ntz")
    cond = (
        (p["parent_id"] == F.lit(app_id))
        & (p["org_id"] == F.lit(ledger_id))
        & (p["status"] == "O")
        & (p["start_date"] <= day)
        & (day < p["end_date"])
    )
    n = F.count_if(cond)
    return p.agg(
        F.lit(ledger_id).cast("bigint").alias("ledger_id"),
        n.cast("bigint").alias("open_count"),
        (n > 0).alias("is_open"),
    )


def inventory_periods(masters: Masters, cfg: RunConfig) -> DataFrame:
    """Inventory periods of the run's organization containing the run day,
    both ends inclusive, whatever their status."""
    p = masters.target("INV_PERIOD")
    orgs = masters.target("ORGANIZATION").filter(
        F.upper(F.col("code")) == F.lit(cfg.org_code.upper())
    ).select(F.col("ref_id").alias("org_ref_id"))
    day = as_of_day(cfg)
    orgs = masters.hint(orgs, "TARGET", "ORGANIZATION")
    inside = p.join(orgs, p["org_id"] == orgs["org_ref_id"], "left_semi").filter(
        (F.to_date(p["start_date"]) <= day) & (day <= F.to_date(p["end_date"]))
    )
    n = F.count(F.lit(1))
    return inside.agg(n.cast("bigint").alias("open_count"), (n > 0).alias("is_open"))


@dataclasses.dataclass(frozen=True)
class RunContext:
    user_id: int | None
    unit_id: int | None
    ledger_id: int | None
    inventory_org_id: int | None
    default_category_id: int | None
    purchasing_app_id: int | None
    purchasing_open: bool
    inventory_open: bool

    @property
    def warning(self) -> bool:
        """A missing inventory organization lets rows pass but warns the run."""
        return self.inventory_org_id is None

    @classmethod
    def resolve(cls, masters: Masters, cfg: RunConfig) -> "RunContext":
        row = context_row(masters, cfg).first()
        po = purchasing_periods(masters, cfg, row["ledger_id"], row["purchasing_app_id"]).first()
        inv = inventory_periods(masters, cfg).first()
        return cls(
            user_id=row["user_id"],
            unit_id=row["unit_id"],
            ledger_id=row["ledger_id"],
            inventory_org_id=row["inventory_org_id"],
            default_category_id=row["default_category_id"],
            purchasing_app_id=row["purchasing_app_id"],
            purchasing_open=bool(po["is_open"]),
            inventory_open=bool(inv["is_open"]),
        )

