"""Second opinions in plain SQL.

Beside most jobs lies a ``.sql`` file that states the same result for DuckDB, in the most direct
way and with no regard for scale: days are expanded, pairs are enumerated, and windows span whole
tables. The tests compare every job with its statement. A statement reads the input tables by name,
and may build on others that it lists in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files(*folders: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *folders)
        for path in folder.rglob("*.sql")
    }


def has_statement(name: str, *folders: Path) -> bool:
    return name in _files(*folders)


def load_statement(name: str, *folders: Path) -> str:
    """The statement in ``<name>.sql``, in the library or further ``folders``, with everything that it uses."""
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        if part not in parts:
            text = _files(*folders)[part].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(text):
                for used in line.split(", "):
                    include(used)
            parts[part] = text

    include(name)
    definitions = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
