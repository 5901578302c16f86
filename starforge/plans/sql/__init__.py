"""Independent DuckDB statements of what the exact reports return.

Each ``<name>.sql`` reads the raw feeds as views named after them
(``listen_log``, ``song_files``, ``storm_events``, ``temperature_readings``)
and returns the rows the Spark query of the same name must return.  They
are used by the tests as brute-force checks; the library never runs them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
