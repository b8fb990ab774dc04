"""tidemark: price-series and service-request analytics as Spark DataFrame jobs.

The package is organised by role:

- ``sources``   read the raw inputs (price store, vendor downloads, request
                exports) and write the store, report and snapshot tables;
- ``functions`` column expressions: coercion, parsing, display formatting;
- ``operators`` DataFrame -> DataFrame transformations (windows, aggregates,
                rankings, refresh logic, sketches);
- ``plans``     end-to-end jobs that chain operators and write their outputs;
- ``streaming`` Structured Streaming versions of the incremental jobs;
- ``jobs``      one ``(spark, tables_dir) -> DataFrame`` entry point per query.

Every operator is built from Spark's own expressions so Catalyst can prune,
push down and pipeline it; Python runs only to build plans, plus one small
Arrow-batched formatter where exact decimal rounding is needed.
"""

__all__ = ["jobs"]
