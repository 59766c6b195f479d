"""DuckDB statements of what some jobs return, to cross-check the Spark plans.

Each statement lives in a ``.sql`` file beside the operator module that
computes it and is named after the job.  Statements may use the feed views
of ``operators/feed_views.sql`` (``parsed``, ``stored``, ``station_minute``,
``location_hour``, ``minute_table``).  Every statement is self-contained
DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "operators"

TABLES = ("asos_reports", "history_requests", "map_requests", "cluster_runs", "cluster_seeds")


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "feed_views")


def statement(name: str) -> str:
    """The full DuckDB statement of one job, feed views included."""
    views = (_HERE / "feed_views.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return f"{views}\nSELECT * FROM (\n{body}\n) AS result"


def all_sql() -> dict[str, str]:
    return {n: statement(n) for n in names()}


def run(name: str, tables_dir: str):
    """Run one statement on DuckDB over a folder of Parquet tables; returns pandas."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(statement(name)).fetchdf()
