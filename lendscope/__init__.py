"""lendscope: loads and reports for microloan data, built on Spark DataFrames.

The package turns saved API responses into typed tables of loans, lending
partners and loan-lender links, and reports on them: trailing 28-day funding,
new and active lenders, volume shares by country and partner, data-quality
checks, lender behaviour and estimates for very large tables.

Layout:

* ``sources``   -- reading stored tables, saved API pages and snapshot records.
* ``functions`` -- column expressions (effective funded date, JSON repair, ...).
* ``operators`` -- reusable DataFrame operators (calendars, trailing windows,
  shares, key checks, the link conflict rule, graph steps, sketches).
* ``plans``     -- reports: pure functions from DataFrames to a DataFrame.
* ``sinks``     -- appends with key checks, merges, CSV export.
* ``streaming`` -- Structured Streaming versions of the loads and reports.
* ``jobs``      -- each report or load bound to a data folder as
  ``job(spark, data_dir) -> DataFrame``; ``python -m lendscope`` runs them.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
