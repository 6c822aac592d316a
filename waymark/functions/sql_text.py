"""Building Spark SQL expression text for wide, repetitive column logic.

An expression handed to Spark as one piece of SQL text costs one call from Python
to the JVM; built from Column objects, the same logic over dozens of columns
costs thousands of calls and seconds of driver time per query. These helpers
quote names and values so the text is always well formed.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A quoted column or field name."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal; characters outside printable ASCII are written as \\uXXXX."""
    out = []
    for ch in value:
        if ch in ("\\", "'"):
            out.append("\\" + ch)
        elif 0x20 <= ord(ch) < 0x7F:
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


def any_of(predicates) -> str:
    return "(" + " OR ".join(f"({p})" for p in predicates) + ")"
