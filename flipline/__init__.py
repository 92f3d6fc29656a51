"""flipline: retail-resale analytics on Spark.

Finds source-retailer items that resell at a profit on a marketplace and keeps
purchase and inventory balances, starting from API replies that something else
has landed in a ``responses`` table.  Every operator is a function from
DataFrames to DataFrames, so the whole plan stays inside Catalyst.

Layout:

* ``sources``   - readers for landed replies (JSON, XML, TSV), sheet import/export.
* ``functions`` - column expressions shared by operators (money, UPCs, times).
* ``operators`` - table operators: catalog, taxonomy, matching, pricing,
  freshness work lists, usage counters, inventory and keyed merges.
* ``plans``     - multi-step jobs (discovery run, crawl, review, inventory run)
  that write versioned snapshots.
* ``streaming`` - Structured Streaming versions of the continuous jobs.
* ``jobs``      - one function per job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
