"""DuckDB statements of what the queries return, used to check the Spark jobs.

Each query's SQL lives in a ``.sql`` file beside the module that computes
it.  A first line ``-- needs: <prelude>`` names the shared definitions it
builds on (``stream_entities`` decodes the record stream, ``feed_checks``
splits and checks the feed lines); the statement runs over views named after
the input tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "operators", _HERE / "plans", _HERE / "streaming"]
_PRELUDES = {"stream_entities", "feed_checks"}


def _prelude(name: str) -> str:
    text = (_HERE / "operators" / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def statement(path: Path) -> str:
    """The runnable statement of one query file, its prelude prepended."""
    lines = path.read_text().splitlines()
    needs = []
    if lines and lines[0].startswith("-- needs:"):
        needs = [n.strip() for n in lines[0].split(":", 1)[1].split(",") if n.strip()]
        lines = lines[1:]
    body = "\n".join(lines).strip()
    if not needs:
        return body
    return "WITH " + ",\n".join(_prelude(n) for n in needs) + "\n" + body


def duckdb_queries() -> dict[str, str]:
    """Query name -> DuckDB statement, for every query that has a SQL file."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            if path.stem not in _PRELUDES:
                out[path.stem] = statement(path)
    return out
