"""Reference SQL queries that specify each job's expected output.

Each package keeps its specs in its ``sql`` folder. They target DuckDB and favor readability over scalability.
The tests compare every Spark job's output with its spec. ``{{ name }}`` includes another spec as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


@cache
def spec_files() -> dict[str, Path]:
    """Return the path of every SQL spec, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_spec_sql(name: str) -> str:
    """Load the spec ``name`` with its includes expanded. The query expects views named after the source tables."""
    template = spec_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_spec_sql(match.group(1))})", template
    )
