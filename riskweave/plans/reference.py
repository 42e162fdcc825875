"""Reference SQL of the jobs, kept beside them as ``<job>.sql`` files.

The statements are plain SQL over the raw tables registered under their own
names.  They state what each job returns in a second, independent form and are
used by the test suite to cross-check the Spark plans on small inputs.  A file
may embed another one as a subquery with ``@name``.
"""

from __future__ import annotations

import re
from importlib import resources

_TOKEN = re.compile(r"@([a-z_][a-z0-9_]*)")


def available() -> list[str]:
    files = resources.files(__package__)
    return sorted(p.name[:-4] for p in files.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL text of ``name`` with every ``@other`` replaced by ``(other's SQL)``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()

    def expand(match: re.Match) -> str:
        return "(" + reference_sql(match.group(1)) + ")"

    return _TOKEN.sub(expand, text)
