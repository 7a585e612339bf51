"""vaxlake: a PySpark batch and streaming library for vaccination reporting data.

Raw location dimensions (CSV) and nested per-location reading series (multi-line
JSON) are refined through bronze, silver and gold tables, and ranked into monthly
and yearly leaderboards. A flat feed of reading reports can be deduplicated,
validated, merged to its latest revisions and streamed.

Everything is a composition of Spark's own DataFrame operators, so Catalyst plans
the work and it runs unchanged on a local session or a large cluster.

Start with ``vaxlake.plans.layers.full_refresh`` (raw files to the gold leaderboard),
``vaxlake.plans.leaderboards`` (the reports as DataFrame functions),
``vaxlake.plans.jobs`` (one job per query over a folder of tables),
``vaxlake.streaming`` (the streaming jobs) or ``python -m vaxlake`` (the command line).
"""

__version__ = "0.1.0"
