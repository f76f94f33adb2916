"""Reference SQL kept beside the jobs, as an independent statement of what
several jobs return.  The SQL runs over views named after the tables
(``order_feed``, ``order_item_feed``, ...) in any engine that reads Parquet;
the tests run it in DuckDB and compare."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("tidemark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
