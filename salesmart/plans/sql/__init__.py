"""Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

Each ``<query>.sql`` file is the plain, unoptimised statement of one query over
the raw tables (``src1_mock_data``, ``src2_mock_data``, ``csv_files``,
``csv_rows``). Files that start with ``-- uses: star`` reference the star-schema
CTEs of ``star_ctes.sql``, which are prefixed when the file is loaded.
"""

from __future__ import annotations

from importlib import resources

_STAR_MARK = "-- uses: star"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    body = _read(name)
    if body.lstrip().startswith(_STAR_MARK):
        return _read("star_ctes") + ",\n" + body.split("\n", 1)[1].lstrip().removeprefix("WITH").lstrip()
    return body


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "star_ctes.sql")
