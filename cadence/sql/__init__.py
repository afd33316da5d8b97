"""DuckDB SQL stating what each query returns, over the landed tables as views.

One file per query, named after it. The tests run each file in DuckDB and compare its
rows with the Spark job's rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
