"""Shared setup of the reports and stages: tables, masters, run context."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from docshift.config import DEFAULT, RunConfig
from docshift.operators import extract as ex
from docshift.operators.context import RunContext
from docshift.operators.masters import Masters
from docshift.sources.sinks import materialize
from docshift.sources.tables import Tables


@dataclasses.dataclass
class Env:
    """Inputs of one run: schema-checked tables, masters and constants."""

    tables: Tables
    masters: Masters
    cfg: RunConfig
    _ctx: RunContext | None = None

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @property
    def ctx(self) -> RunContext:
        if self._ctx is None:
            self._ctx = RunContext.resolve(self.masters, self.cfg)
        return self._ctx

    @property
    def unit_id(self) -> int | None:
        return self.ctx.unit_id

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def with_tables(self, **tables: DataFrame | str) -> "Env":
        return Env(self.tables.with_tables(**tables), self.masters, self.cfg, self._ctx)


def env(spark: SparkSession, base: str, cfg: RunConfig | None = None,
        tables: Tables | None = None) -> Env:
    cfg = cfg or DEFAULT
    t = tables or Tables(spark, base)
    return Env(t, Masters(t["ref_codes"], cfg.broadcast_rows), cfg)


def candidates(e: Env, scope_from: int | None = None, scope_to: int | None = None,
               require_received: bool = True, shipments: DataFrame | None = None) -> DataFrame:
    return ex.receipt_candidates(e.tables, e.masters, e.cfg, scope_from, scope_to,
                                 require_received, shipments)


def staged_extract(e: Env, scope_from: int | None = None, scope_to: int | None = None,
                   require_received: bool = True,
                   shipments: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(line staging rows, header staging rows) of a fresh extract."""
    cand = candidates(e, scope_from, scope_to, require_received, shipments)
    lines = ex.stage_lines(ex.latest_receipt(cand, ex.LINE_FIELDS), e.tables, e.masters, e.cfg)
    headers = ex.stage_headers(cand, lines)
    return lines, headers


def staged_headers(e: Env, scope_from: int | None = None, scope_to: int | None = None) -> DataFrame:
    """The header staging rows of a fresh extract alone.

    Of the lines they only need keys and site, so no attribute slots of transactions are
    read. The candidates are written once, as headers and lines both start from them.
    """
    columns = dict.fromkeys(["po_line_location_id", "ship_to_location_code", *ex.NARROW_FIELDS, *ex.HEADER_FIELDS])
    cand = materialize(candidates(e, scope_from, scope_to).select(*columns), "header-candidates")
    lines = ex.stage_lines(ex.latest_receipt(cand, ex.NARROW_FIELDS), e.tables, e.masters, e.cfg, full=False)
    return ex.stage_headers(cand, lines)


def staged_line_keys(e: Env, scope_from: int | None = None,
                     scope_to: int | None = None) -> DataFrame:
    """The lines a fresh extract would stage, with keys, vendor, site,
    unit and quantity only: what sizing and readiness reports read, so the
    scans and shuffles carry no attribute slots."""
    cand = candidates(e, scope_from, scope_to)
    return ex.stage_lines(ex.latest_receipt(cand, ex.NARROW_FIELDS), e.tables, e.masters, e.cfg,
                          full=False)
