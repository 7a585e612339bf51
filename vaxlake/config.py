"""Shared names and defaults for the layer jobs and reports."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

# Codes that start with this prefix are roll-ups (world, regions, income groups),
# not locations; the leaderboards leave them out.
ROLLUP_PREFIX = "OWID"

# How many leaders each leaderboard keeps per period.
TOP_N = 10

# The date pattern every raw date string is meant to follow.
DATE_PATTERN = "yyyy-MM-dd"

# The measure the leaderboards rank on, and the reading fields every series must carry.
TOTAL = "total_vaccinations"


def run_timestamp() -> datetime:
    """One processing timestamp for a whole run, as a UTC instant."""
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class Layout:
    """Where the three layers live: one catalog database and one folder each.

    ``root`` is a folder every executor can reach (on a cluster, shared storage).
    """

    root: str
    bronze_db: str = "bronze"
    silver_db: str = "silver"
    gold_db: str = "gold"

    def folder(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.folder(layer)}/{table}"

    def database(self, layer: str) -> str:
        return {"bronze": self.bronze_db, "silver": self.silver_db, "gold": self.gold_db}[layer]

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    @staticmethod
    def unique(root: str) -> "Layout":
        """A layout with database names of its own, so that runs sharing one session never meet."""
        tag = uuid.uuid4().hex[:10]
        return Layout(root=root, bronze_db=f"bronze_{tag}", silver_db=f"silver_{tag}", gold_db=f"gold_{tag}")


@dataclass
class RunContext:
    """Per-run settings: the layout, the run timestamp and the leaderboard parameters."""

    layout: Layout
    run_ts: datetime = field(default_factory=run_timestamp)
    rollup_prefix: str = ROLLUP_PREFIX
    top_n: int = TOP_N
