"""Reference SQL definitions of the queries, used to validate results on a second engine.

Each definition is a DuckDB ``.sql`` file in the ``sql`` directory of its query's package. It can
include another definition as a subquery by using ``{{name}}`` in place of a table name.
"""

import re
from pathlib import Path

_DEFINITIONS_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_definition(name: str, *extra_dirs: Path) -> str:
    """Load the named definition and expand its includes into one query over the source tables."""
    paths = [
        path
        for root in (_DEFINITIONS_DIR, *extra_dirs)
        for path in root.rglob(f"{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"expected one definition named {name}, found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_definition(match[1], *extra_dirs)})", sql
    )
