"""SQL statements (DuckDB dialect) of what some jobs return.

Each ``.sql`` file in this folder is named for the job it describes and reads
the tables as views under their own names. Tests compare the Spark jobs with
these statements.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text, one entry per ``.sql`` file here."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
