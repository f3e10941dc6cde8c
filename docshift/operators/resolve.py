"""Exactly-one lookups of natural keys in master data.

Every legacy code is turned into a target id by the same rule: the master
rows that qualify for the key are counted; exactly one gives its id
(``resolved``), none gives ``missing`` and several give ``ambiguous``, both
without an id; a NULL guard value skips the lookup (``skipped``) without an
error. The row count of the input never changes.

The master is aggregated to one row per key *before* it meets the fact
rows, so a plain left join cannot multiply facts, and the aggregate is
small enough to broadcast whenever the master is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESOLVED, MISSING, AMBIGUOUS, SKIPPED = "resolved", "missing", "ambiguous", "skipped"
FAILED_OUTCOMES = (MISSING, AMBIGUOUS)


def failed(outcome: Column) -> Column:
    return outcome.isin(*FAILED_OUTCOMES)


def resolve_unique(
    rows: DataFrame,
    master: DataFrame,
    keys: Sequence[tuple[Column, Column]],
    payload: dict[str, Column],
    outcome: str,
    guards: Sequence[Column] | None = None,
    count: Column | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Resolve ``keys`` of ``rows`` against qualifying ``master`` rows.

    ``keys`` pairs a row expression with a master expression; they are
    compared with ``=`` so a NULL never matches. ``payload`` names the output
    columns taken from the single qualifying row. ``guards`` (default: the
    row key expressions) must all be non-NULL, else the outcome is
    ``skipped``. ``count`` overrides what is counted per key (for instance
    distinct header ids of a master kept at a finer grain). ``broadcast``
    marks the aggregated master as small, a decision the caller makes from
    the master's checked size.
    """
    tag = outcome
    key_names = [f"__{tag}_k{i}" for i in range(len(keys))]
    master_keys = [f"__{tag}_m{i}" for i in range(len(keys))]
    n_name = f"__{tag}_n"
    agg = master.groupBy(*[m.alias(k) for (_, m), k in zip(keys, master_keys)]).agg(
        (count if count is not None else F.count(F.lit(1))).alias(n_name),
        *[F.min(expr).alias(f"__{tag}_{name}") for name, expr in payload.items()],
    )
    if broadcast:
        agg = F.broadcast(agg)
    probe = rows.withColumns({k: r for (r, _), k in zip(keys, key_names)})
    cond = [F.col(k) == F.col(m) for k, m in zip(key_names, master_keys)]
    joined = probe.join(agg, on=cond, how="left")
    guard_cols = list(guards) if guards is not None else [r for r, _ in keys]
    guard_ok = F.lit(True)
    for g in guard_cols:
        guard_ok = guard_ok & g.isNotNull()
    n = F.col(n_name)
    result = (
        F.when(~guard_ok, F.lit(SKIPPED))
        .when(n.isNull() | (n == 0), F.lit(MISSING))
        .when(n == 1, F.lit(RESOLVED))
        .otherwise(F.lit(AMBIGUOUS))
    )
    joined = joined.withColumn(outcome, result)
    joined = joined.withColumns(
        {
            name: F.when(F.col(outcome) == RESOLVED, F.col(f"__{tag}_{name}"))
            for name in payload
        }
    )
    return joined.drop(*key_names, *master_keys, n_name, *[f"__{tag}_{name}" for name in payload])
