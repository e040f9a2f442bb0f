"""DuckDB SQL that states what each report returns, one file per report.

Each file is written in the plain shape of the report's definition (one scan
per measure, no rewrites), so comparing it with the Spark plan checks the
rewrites independently.  Tables are referenced by their own names.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
