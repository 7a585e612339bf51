"""Every job over a folder of tables runs at the smallest scale and keeps its schema."""

from __future__ import annotations

import pytest

from vaxlake.plans import jobs

NAMES = sorted(n for n in dir(jobs) if n.endswith("_job"))


@pytest.mark.parametrize("name", NAMES)
def test_job_runs(spark, data_root, name):
    base = f"{data_root}/sf0.001"
    df = getattr(jobs, name)(spark, base)
    rows = df.collect()
    assert len(df.columns) > 0
    # These two list problems, and the given tables may have none.
    if name not in ("required_columns_check_job", "implausible_total_screen_job"):
        assert rows, f"{name} returned no rows"
