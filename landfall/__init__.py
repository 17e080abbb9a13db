"""landfall: ingest retail invoice lines from CSV uploads through keyed Avro
messages into exactly-once Parquet landings, and audit what landed.

Everything runs as Spark DataFrame or Structured Streaming jobs:

* ``landfall.functions`` - column functions (cell trimming, strict and lenient
  number and date parsing, the Avro binary encoder, summary lines).
* ``landfall.operators`` - DataFrame operators (record transforms, the
  vectorised Avro decoder, landing audits, topic statistics).
* ``landfall.sources`` - CSV uploads and message tables (Parquet files or Kafka).
* ``landfall.streaming`` - the exactly-once landing stream with resume, replay,
  throttling, crash recovery and per-batch metrics.
* ``landfall.plans`` - the end-to-end jobs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
"""

__all__ = ["schemas", "workspace"]
