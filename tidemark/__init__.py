"""tidemark: clickstream analytics on Apache Spark.

Composable DataFrame functions for event-time analytics over shop behaviour
feeds, web access logs, login logs, ad clicks, app-marketing events and order
payments. Every job is a plain DataFrame plan, so the same code runs on a
laptop and on a large cluster; the streaming variants use Structured Streaming
with watermarks, checkpoints and state stores.

Layout:

* ``sources``   – table, text-line, Kafka and socket readers; sinks.
* ``functions`` – column expressions: strict parsers, the seed-55 bitmap
  hash, report formatting.
* ``operators`` – reusable building blocks: tumbling and sliding window
  aggregation, top-N per window, distinct counts, ordered per-key scans,
  lateness rules, daily caps, failure bursts, order/payment matching.
* ``plans``     – the end-to-end jobs, one function per job taking
  ``(spark, data_dir)``.
* ``streaming`` – the continuous versions of the jobs.
"""

__version__ = "0.1.0"
