"""terrace: layered lakehouse tables on Spark.

Raw files and extracts land in a bronze layer, are modelled as Data Vault hubs, links and
satellites in silver, and are published as star-schema dimensions and facts in gold. Along the
way the library offers type 1 and type 2 history, incremental and partition-scoped loads,
data-quality checks and a queryable audit log. Every operator is a function from DataFrames to
DataFrames built on Spark's public API, so Catalyst plans and distributes the work.

Subpackages:

- ``sources``: reading landed files, stored tables and databases; writing tables safely.
- ``functions``: column expressions shared by the operators (parsing, dates, comparisons).
- ``operators``: the reusable table operators (vault, star, history, quality, audit).
- ``plans``: the named jobs over a folder of tables, composed from the operators.
- ``streaming``: Structured Streaming versions of the ingest and history jobs.
"""

__version__ = "0.1.0"
