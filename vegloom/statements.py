"""Load the DuckDB reference SQL used to validate query results against a second engine.

Each ``sql/<name>.sql`` file is in the same package as its query and references tables by name. The
SQL is written for clarity on small data, not for speed. ``${other}`` includes another SQL file.
"""

import re
from pathlib import Path


def load_sql(name: str) -> str:
    """Return the named SQL file's text with ``${...}`` includes expanded recursively."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql(match[1]), template)
