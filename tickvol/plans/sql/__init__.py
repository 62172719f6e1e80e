"""What the queries return, stated in plain DuckDB SQL with no regard for scale. The tests compare the two.

Each file is named for the result it computes, and may use other files' results as tables.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """One self-contained statement over the input tables."""
    definitions = ",\n".join(
        f"{used} AS MATERIALIZED (\n{text})"
        for used, text in _with_dependencies(name).items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _with_dependencies(name: str) -> dict[str, str]:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ordered = {}
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
        if table in names():
            ordered |= _with_dependencies(table)
    return ordered | {name: text}
