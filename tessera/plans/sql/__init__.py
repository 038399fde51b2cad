"""Expected-result SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named for what it computes and runs over the input tables registered as views
under their table names.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def compose(*names: str, **tables: str) -> str:
    """Concatenate SQL files and fill ``{placeholders}`` with table expressions."""
    text = "\n".join(load(n) for n in names)
    for name, expr in tables.items():
        text = text.replace("{" + name + "}", expr)
    return text
