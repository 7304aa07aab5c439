"""Reference SQL of the derived tables, for checking the Spark jobs against DuckDB.

Each ``<name>.sql`` file beside this module states one table in plain SQL over the
snapshot tables (registered as views under their own names). A first line
``-- uses: a, b`` names the derived tables it reads; ``reference_sql`` inlines them
as common table expressions in dependency order. ``catch_records`` has no SQL of its own:
register the stored table under that name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return uses, text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The full SQL of ``name`` with every derived table it reads inlined."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...] = ()) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"circular reference through {n}")
        if n == "catch_records":
            return
        uses, _ = _read(n)
        for u in uses:
            visit(u, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n)[1].strip()}\n)" for n in order[:-1]]
    body = _read(name)[1].strip()
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n) AS result"
