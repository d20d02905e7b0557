"""boxoffice: a Spark-native warehouse for live-event ticketing data.

It turns saved responses of an event-search and an attraction API, availability
lookups and ticket-counter readings into typed tables, current-state merges,
histories, tamper-evident ledgers and counter analytics, using only DataFrame,
SQL and Structured Streaming APIs.

Modules:

* ``sources``    readers for saved pages, lookups and readings, and the API source
* ``functions``  column expressions over JSON variants, text and fingerprints
* ``operators``  DataFrame-to-DataFrame building blocks
* ``sinks``      CSV, text archive, run-stamped table store and JDBC writers
* ``plans``      whole batch jobs built from the operators
* ``streaming``  incremental versions of the jobs
* ``queries``    named queries taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
