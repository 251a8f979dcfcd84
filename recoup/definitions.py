"""Reference SQL definitions for the jobs whose output can be specified exactly.

Each package stores them in its ``sql`` folder, in DuckDB's dialect, over views named after the input tables.
They specify a job's output without regard to performance, and the tests compare the Spark jobs against them.
A ``-- uses: a, b as c`` line includes other definitions as CTEs, each of which is also visible to later ones.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Return the self-contained SQL statement for the definition ``<name>.sql``."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return read_definition(path)
    raise LookupError(f"there is no SQL definition named {name}")


def read_definition(path: Path) -> str:
    """Read a SQL statement from a file and prepend its dependencies as CTEs."""
    statement = path.read_text(encoding="utf-8")
    dependencies = [
        entry.split(" as ")
        for line in _USES_PATTERN.findall(statement)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_definition(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
