"""DuckDB statements that say independently what queries return. The tests compare the two.

A file in `sql/` may select from the other files that its `-- uses:` line names, and writes `$space` for
the characters that trimming removes.
"""

import re
from importlib.resources import files

from tillwise.functions.text import WHITE_SPACE

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    found = {}
    for used in " ".join(re.findall(r"^-- uses: (.+)$", text, re.MULTILINE)).split():
        found |= _load_sql_with_dependencies(used)
    return found | {name: text}


def build_statement(name: str) -> str:
    """One self-contained statement over views that are named like the raw tables."""
    parts = ",\n".join(
        f"{part} AS (\n{text})"
        for part, text in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {parts}\nSELECT * FROM {name}".replace("$space", f"'{WHITE_SPACE}'")
