"""Plain SQL statements (DuckDB dialect) of queries, kept beside their code as checks.

Each ``<name>.sql`` file in this folder states what the query of that name returns,
over the raw tables registered as views under their own names. A statement may use
other statements as relations, declared on a first line ``-- uses: a, b``; they are
placed in front of it as common table expressions. ``$as_of``, ``$run_delivery_id``
and ``$delivery_id`` stand for the run's parameters and are replaced by literals.
"""

from __future__ import annotations

import datetime as dt
import os
import re

FOLDER = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(FOLDER) if f.endswith(".sql"))


def _read(name: str) -> str:
    with open(os.path.join(FOLDER, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _uses(text: str) -> list[str]:
    match = re.match(r"\s*--\s*uses:\s*(.+)", text)
    return [n.strip() for n in match.group(1).split(",")] if match else []


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.datetime):
        value = value.astimezone(dt.timezone.utc)
        return f"TIMESTAMPTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"
    return "'" + str(value).replace("'", "''") + "'"


def statement(name: str, as_of: dt.datetime, run_delivery_id: str, delivery_id: str | None) -> str:
    """The full SQL of one statement, its dependencies inlined and parameters bound."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_read(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _read(name).strip()
    if order:
        ctes = ",\n".join(f"{dep} AS (\n{_read(dep).strip()}\n)" for dep in order)
        body = f"WITH {ctes}\n{body}"
    values = {"$as_of": _literal(as_of), "$run_delivery_id": _literal(run_delivery_id),
              "$delivery_id": _literal(delivery_id)}
    return re.sub(r"\$(as_of|run_delivery_id|delivery_id)\b", lambda m: values[m.group(0)], body)
