"""Reference SQL for the reports whose result can be stated as one query.

Each ``<report>.sql`` file states, in plain SQL over the stored tables
(registered as views named after them), what the report of the same name
returns. The tests run these files in DuckDB and compare the results with
the Spark reports.
"""

from __future__ import annotations

from importlib import resources

# Queries that return exactly what another report returns, computed another
# way (streamed, or refreshed in place): they share that report's SQL.
SAME_RESULT = {
    "funded_trailing_stream": "funded_loans_trailing",
    "monthly_active_lenders_stream": "monthly_active_lenders",
    "new_lenders_stream": "new_lenders_trailing",
}


def reference_sql(name: str) -> str:
    file_name = SAME_RESULT.get(name, name)
    return resources.files(__name__).joinpath(f"{file_name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    files = {
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    }
    return sorted(files | {k for k, v in SAME_RESULT.items() if v in files})
