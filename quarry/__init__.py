"""quarry: raw files to curated tables and answers, as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers for the raw tables, text lines, CSV, JSON.
* ``sinks``     -- writers: text exports, partitioned and bucketed tables,
                   catalog publishing and in-place table changes.
* ``functions`` -- column-expression builders (parsing, cleaning, tokens).
* ``operators`` -- reusable DataFrame -> DataFrame operators (dedupe, skew-safe
                   joins and aggregates, sessionization, row positions, graph search,
                   pair similarity).
* ``plans``     -- end-to-end jobs over the raw tables, one function per job,
                   each taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` -- the same jobs driven by Structured Streaming with checkpoints.
"""

__version__ = "0.1.0"
