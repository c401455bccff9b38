"""DuckDB reference SQL for the named queries, used to test the Spark plans.

Each `<name>.sql` file beside the plans states what one query returns over the base
tables (`balance`, `price`, `target_allocation`, `payload`, `ledger_line`). Header lines:

    -- uses: a, b                  read other queries by name; they are supplied as CTEs
    -- base: balance = x           run the used queries with query `x` standing for table
                                   `balance` (for example a filtered or parsed balance)

Files whose name starts with `_` are shared steps, usable by name but not queries.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("holdwise.plans",)
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)
_BASE = re.compile(r"^--\s*base:\s*(.+)$", re.MULTILINE)


def _raw() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def _rename(sql: str, mapping: dict[str, str]) -> str:
    for table, query in mapping.items():
        sql = re.sub(rf"\b(FROM|JOIN)\s+{table}\b", rf"\1 {query}", sql)
    return sql


def _expand(name: str, raw: dict[str, str], mapping: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"cyclic reference SQL: {' -> '.join((*seen, name))}")
    text = raw[name]
    uses = _USES.search(text)
    base = _BASE.search(text)
    body = _rename(_BASE.sub("", _USES.sub("", text)).strip(), mapping)
    deps = [d.strip() for d in uses.group(1).split(",") if d.strip()] if uses else []
    subs = dict(
        (k.strip(), v.strip()) for k, v in (p.split("=") for p in base.group(1).split(","))
    ) if base else {}
    inner = {**mapping, **subs}
    ctes = [f"{q} AS (\n{_expand(q, raw, mapping, (*seen, name))}\n)" for q in subs.values()]
    ctes += [f"{d} AS (\n{_expand(d, raw, inner, (*seen, name))}\n)" for d in deps]
    if not ctes:
        return body
    joined = ",\n".join(ctes)
    if body.upper().startswith("WITH "):
        return f"WITH {joined},\n{body[5:]}"
    return f"WITH {joined}\n{body}"


def reference_sql(name: str) -> str:
    """The complete DuckDB SQL of one query."""
    return _expand(name, _raw(), {})


def all_reference_sql() -> dict[str, str]:
    raw = _raw()
    return {name: _expand(name, raw, {}) for name in sorted(raw) if not name.startswith("_")}
