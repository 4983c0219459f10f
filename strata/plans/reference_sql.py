"""Reference SQL of the jobs, for cross-checking them on another engine.

Each job with a statable result has a ``sql/<job name>.sql`` file holding a
SELECT over the raw tables (registered as views under their table names) and
the silver and gold layers of ``sql/layers.sql``.  The statements are written
independently of the DataFrame code, in plain SQL that DuckDB runs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Statements of the streaming jobs sit beside their code and use the same layer definitions.
STREAMING_SQL_DIR = Path(__file__).parent.parent / "streaming" / "sql"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    files = [*SQL_DIR.glob("*.sql"), *STREAMING_SQL_DIR.glob("*.sql")]
    return sorted(p.stem for p in files if p.stem != "layers")


def reference_sql(job: str) -> str:
    """The full statement for ``job``: the layer definitions, then its SELECT."""
    layers = (SQL_DIR / "layers.sql").read_text()
    path = SQL_DIR / f"{job}.sql"
    if not path.exists():
        path = STREAMING_SQL_DIR / f"{job}.sql"
    body = path.read_text()
    return "WITH " + _strip_comments(layers).strip() + "\n" + body.strip() + "\n"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
