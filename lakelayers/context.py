"""The run context shared by every table written in one refresh."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakelayers.functions.dates import ts_literal


@dataclasses.dataclass(frozen=True)
class RunContext:
    """One run id and one load time for a whole refresh, so results are reproducible.

    ``lookback_days`` widens each incremental cutoff; ``full_refresh`` makes
    every table rebuild from all of its input. Change times after ``as_of``,
    which a source's wrong clock makes, are loaded but don't move a table's mark.
    """

    run_id: str = dataclasses.field(default_factory=lambda: f"run-{uuid.uuid4().hex[:16]}")
    loaded_at: dt.datetime = dataclasses.field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    lookback_days: int = 3
    full_refresh: bool = True
    as_of: dt.datetime | None = None

    def loaded_at_col(self) -> Column:
        return ts_literal(self.loaded_at)

    def run_id_col(self) -> Column:
        return F.lit(self.run_id)

    def with_(self, **changes) -> "RunContext":
        return dataclasses.replace(self, **changes)
