"""gustline: weather-reading pipelines on Spark.

The library turns recorded or live current-conditions lookups for a catalog of
locations into JSON reading messages, decodes those messages leniently, and
computes per-place statistics over event-time windows, in batch and in
Structured Streaming. Every transformation is a plain ``DataFrame -> DataFrame``
(or ``Column -> Column``) function, so the same code serves batch backfills,
streaming jobs and tests.

Subpackages:

* ``functions`` - column expressions (decoding, rounding, time conversion).
* ``sources``   - readers for the catalog, provider calls, topic and sink tables.
* ``operators`` - batch transformations grouped by the data they work on.
* ``streaming`` - Structured Streaming jobs and their batch-equivalent changelog.
* ``sinks``     - table, topic and JDBC writers.
* ``plans``     - whole jobs taking ``(spark, data_dir)``.
"""

__all__ = ["settings", "schemas"]
