"""Reference SQL of the queries, for DuckDB over the raw tables registered as views.

`model.sql` defines the loaded model tables as common table expressions;
each `<query>.sql` either starts with further expressions (a leading comma)
or is the final SELECT. These statements restate what each query returns in
plain SQL (with the real fan-out joins and the OR join of the radius
report), and the tests compare the Spark results with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "model")


def statement(name: str) -> str:
    """The full statement of a query: the model expressions followed by the query's own text."""
    body = (_HERE / f"{name}.sql").read_text()
    model = (_HERE / "model.sql").read_text()
    return model.rstrip() + "\n" + body
