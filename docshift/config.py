"""Run configuration: every site-specific constant of a migration run."""

from __future__ import annotations

import dataclasses
import datetime as dt


@dataclasses.dataclass(frozen=True)
class RunConfig:
    """Constants of one migration run.

    ``as_of`` stands for the run's clock: every validity test of the target
    masters is made against this one instant, so a run is repeatable.
    """

    as_of: dt.datetime = dt.datetime(2026, 12, 28, 12, 0, 0)
    # Conversion user, looked up by exact name; caller_user_id is the fallback.
    user_name: str = "CONVUSER"
    caller_user_id: int | None = None
    # Operating unit (by name) and inventory organization (by code).
    unit_name: str = "Domestic Merchandise"
    org_code: str = "DMI"
    # Category set whose members are valid receipt categories.
    set_name: str = "Inventory"
    # Value map that translates legacy payment terms names.
    map_code: str = "AP_TERMS_MAP"
    # Application whose periods gate purchasing.
    purchasing_application: str = "PO"
    # Legacy person type whose receipts are not migrated; target employee type.
    excluded_person_type: int = 9
    employee_person_type: int = 6
    # Import batches of about this many headers.
    batch_size: int = 10000
    batch_base: int = 1
    # First interface ids handed out by a validation run.
    header_start: int = 1
    line_start: int = 1
    # Masters with at most this many rows are broadcast to the fact side; a
    # lookup broadcasts one row per key (key, count, id), about 50 bytes.
    broadcast_rows: int = 500_000

    def replace(self, **changes) -> "RunConfig":
        return dataclasses.replace(self, **changes)


DEFAULT = RunConfig()
