"""Independent DuckDB SQL reference implementations of the deterministic jobs.

Each file is named after its job and reads views named after the input tables. A `{{name}}`
placeholder includes another file from this package or from the shared fragments in `parts`.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def get_query(name: str) -> str:
    """Return the named SQL query with all includes expanded recursively."""
    query_path = files(__name__) / f"{name}.sql"
    template = (
        query_path
        if query_path.is_file()
        else files(__name__) / "parts" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: "\n" + get_query(match[1]), template)
