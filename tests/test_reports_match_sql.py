"""Every report against an independent DuckDB statement of what it returns,
on the smallest sample and on the copy with nulls and repeated rows."""

from __future__ import annotations

import collections
import os

import pytest

from compare import diff, duck, rows_of
from docshift.plans import (
    
    signoff_sql as so, stages, validation, validation_sql as vs,
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_interface_ids_are_dense_in_key_order(spark, data_dir, folder):
    """Ids follow the processing order; rows that tie on the whole order key
    may take their consecutive ids in any order, so ties are compared as
    sets of ids."""
    base = os.path.join(data_dir, folder)
    got = rows_of(validation.assign_interface_ids(spark, base))
    want = duck(base, vs.NEW_INTERFACE_IDS)

    def by_key(rows):
        groups = collections.defaultdict(list)
        for entity, header, txn, code, iid in rows:
            key = (entity, txn) if entity == "line" else (entity, header, code)
            groups[key].append(iid)
        return {k: sorted(v) for k, v in groups.items()}

    assert by_key(got) == by_key(want)
    for entity in ("header", "line"):
        ids = sorted(r[4] for r in got if r[0] == entity)
        assert ids == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_run_matches_sql(spark, data_dir, folder):
    """The whole validation run; lines that repeat a transaction id tie in
    the numbering order, so their interface ids are compared as sets."""
    base = os.path.join(data_dir, folder)
    got = rows_of(stages.validate_receipts(spark, base))
    want = duck(base, vs.VALIDATION_RUN_LINES)
    id_at = 3

    def without_ids(rows):
        return [r[:id_at] + r[id_at + 1:] for r in rows]

    def ids_by_txn(rows):
        groups = collections.defaultdict(list)
        for r in rows:
            groups[r[0]].append(r[id_at])
        return {k: sorted(v) for k, v in groups.items()}

    only_spark, only_sql = diff(without_ids(got), without_ids(want))
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
    assert ids_by_txn(got) == ids_by_txn(want)
