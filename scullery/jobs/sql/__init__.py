"""What the jobs compute, stated independently in plain SQL for DuckDB. The tests compare the two.

``<job>.sql`` is one query over the data folder's tables. Definitions that several queries share
are under ``shared/``, and a query pulls one in as a subquery by writing ``{{name}}``.
"""

import re
from importlib.resources import files

_SHARED = re.compile(r"\{\{(\w+)\}\}")


def statement_for(job_name: str) -> str | None:
    """The self-contained SQL for a job; ``None`` if SQL cannot state its whole result."""
    source = files(__name__) / f"{job_name}.sql"
    return expand(source.read_text(encoding="utf-8")) if source.is_file() else None


def expand(query: str) -> str:
    """Replace each ``{{name}}`` with the shared definition of that name."""

    def subquery(mention: re.Match) -> str:
        source = files(__name__) / "shared" / f"{mention[1]}.sql"
        return f"(\n{expand(source.read_text(encoding='utf-8'))})"

    return _SHARED.sub(subquery, query)
