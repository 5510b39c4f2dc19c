"""Reference SQL statements for the jobs, which the tests run in DuckDB.

Each statement is stored next to its job as ``<job>.sql``. It may start with ``-- uses: <file>``
directives that include shared common table expressions, with paths relative to this package.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from string import Template

# Shared regular expressions, referenced in statements through placeholders such as $padding.
PATTERNS = {
    "padding": r"'^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$'",
    "integer": r"'^[+-]?[0-9]+$'",
    "decimal": r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'",
    "time_text": (
        r"'^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
        r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$'"
    ),
    # Syntax outside string literals that DuckDB accepts but strict JSON does not.
    "lenient_json": r"""'(?is)^([^"]|"([^"\\]|\\.)*")*(,\s*[\]}]|nan|inf)'""",
}

_USES_DIRECTIVE = re.compile(r"^-- uses: (\S+)$", re.MULTILINE)


def get_statement_path(job: Callable) -> Path:
    """Return the path of a job's SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def render_statement(statement: str) -> str:
    """Prepend the shared CTEs a statement uses and substitute its pattern placeholders."""
    package_dir = Path(__file__).parent
    if ctes := [
        (package_dir / name).read_text("utf-8").strip()
        for name in _USES_DIRECTIVE.findall(statement)
    ]:
        statement = "WITH\n{}\nSELECT * FROM (\n{}\n)".format(
            ",\n".join(ctes), statement.strip()
        )
    return Template(statement).safe_substitute(PATTERNS)


def plain_sql(job: Callable) -> str:
    """Return a DuckDB query over the raw inputs, equivalent to the job with default arguments."""
    return render_statement(get_statement_path(job).read_text("utf-8"))
