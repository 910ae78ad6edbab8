"""End-to-end jobs over a folder of corpus tables.

:mod:`corpuslens.plans.queries` has one function per published query, each
taking ``(spark, tables_dir)``. :mod:`corpuslens.plans.reports` has the
report jobs that write CSV and Parquet outputs. Reference SQL (DuckDB) for
the deterministic queries lives in ``sql/<query>.sql`` and is loaded with
:func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL that states what query ``name`` returns, if there is one.

    The SQL reads views ``articles``, ``article_sections``, ``article_lines`` and ``event_list``.
    """
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
