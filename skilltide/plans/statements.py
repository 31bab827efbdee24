"""The SQL statements of the named queries, in DuckDB's dialect.

They say what a query returns in the plainest terms, with no regard for scale, and the tests
compare the two. They read the input tables as views of the same names, and may use the common
table expressions in ``shared.sql``.
"""

from __future__ import annotations

import inspect
from pathlib import Path

from skilltide.plans import Query


def get_sql_statement(query: Query) -> str | None:
    """The complete statement of ``query``, or None if SQL cannot state its result."""
    own = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not own.exists():
        return None
    shared = Path(__file__).with_name("shared.sql").read_text(encoding="utf-8")
    return f"{shared}\nSELECT * FROM (\n{own.read_text(encoding='utf-8')})"
