"""postyard: Spark jobs that turn landed social posts, free-text account handles,
explorer pages and a run-history table into clean, analysis-ready tables.

Layout:

* ``postyard.functions`` - Column -> Column building blocks (term matching, JSON
  clean-up, id and timestamp parsing, handle normalisation, HTML tag extraction).
* ``postyard.sources`` - readers with declared schemas for the landed tables.
* ``postyard.operators`` - DataFrame -> DataFrame transforms, one module per area.
* ``postyard.sinks`` - table writers (append without repeats, whole replacement,
  review CSV, sorted and indexed layouts, JDBC).
* ``postyard.plans`` - the named queries and batch jobs, each a function of
  ``(spark, base_dir)``.
* ``postyard.streaming`` - Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"
