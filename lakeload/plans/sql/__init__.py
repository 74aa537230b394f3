"""Reference SQL (DuckDB dialect) stating what some jobs return, over the raw tables as views.

Each ``<job>.sql`` file beside this module computes the job's expected result;
the test suite compares the Spark job with it. ``{<name>}`` in a statement stands
for another statement of this folder.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one job."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z]\w*)\}", lambda m: f"(\n{load(m[1])}\n)", text)


def available() -> list[str]:
    """The jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
