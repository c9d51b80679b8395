"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``.sql`` file beside the operator modules computes one job's result
over views named after the input tables. Files may select from ``decoded``
(the decoding query, spliced in as a common table expression) and may use
another file's result as ``@name@``, which is spliced in as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"
_INCLUDE = re.compile(r"@([a-z_]+)@")


def sql_text(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [l for l in text.splitlines() if not l.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _expand(body: str) -> str:
    return _INCLUDE.sub(lambda m: "(" + _expand(sql_text(m.group(1))) + ")", body)


def reference_query(name: str) -> str:
    return compose(sql_text(name))


def compose(text: str) -> str:
    """Expand ``@name@`` includes and splice in the decoding query when the
    text reads ``decoded``."""
    lines = [l for l in text.splitlines() if not l.lstrip().startswith("--")]
    body = _expand("\n".join(lines).strip().rstrip(";"))
    if not re.search(r"\bdecoded\b", body):
        return body
    cte = "decoded AS (\n" + sql_text("decoded_messages") + "\n)"
    if re.match(r"(?is)^\s*WITH\b", body):
        return "WITH " + cte + ",\n" + re.sub(r"(?is)^\s*WITH\b", "", body, count=1)
    return "WITH " + cte + "\n" + body


def reference_queries() -> dict[str, str]:
    return {p.stem: reference_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != "decoded_messages"}
