"""cadence: turn raw listening logs and a song catalog into analysis-ready tables on Spark.

The package is organised by the kind of work each module does:

* ``sources``   - readers for the raw catalog, event log and CSV extract, and staging loads
* ``functions`` - column expressions (time keys, calendar parts, casts, width cuts, hashes)
* ``operators`` - relational building blocks (filters, song matching, merges, quality checks, sinks)
* ``plans``     - star-schema, lookup-table and report builders, and the end-to-end load jobs
* ``streaming`` - incremental loads that read only newly arrived files
"""

__version__ = "0.1.0"
