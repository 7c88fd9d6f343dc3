"""Reference SQL for the named queries, written for DuckDB over the raw tables.

Each query's SQL lives in ``sql/<name>.sql`` beside this module. Files that
read the star continue the common table expressions of ``sql/star.sql``.
The SQL states what a query returns in plain relational terms, and the test
suite compares the Spark result with it.
"""

from __future__ import annotations

from importlib import resources

_STAR = "star.sql"
#: Queries that continue the star with the sampled-basket expressions.
_SAMPLED = {"sample_baskets", "popular_items", "basket_item_sets", "basket_shape"}
_PARTS = {"star.sql", "sampled_orders.sql"}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name not in _PARTS)


def reference_sql(name: str) -> str:
    """Complete SQL text for query ``name``."""
    body = _read(f"{name}.sql")
    prefix = _read(_STAR)
    if name in _SAMPLED:
        prefix += _read("sampled_orders.sql")
    return prefix + "\n" + body
