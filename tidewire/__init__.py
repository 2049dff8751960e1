"""tidewire: message-stream reshaping jobs on Spark.

Text messages are read from a topic (a Kafka topic, or a captured topic held in
Parquet), reshaped with plain DataFrame expressions, and published as prefixed
text, one-line JSON, bare Avro datums or registry-framed Avro.  The same
transform runs as a batch backfill or as a Structured Streaming query.

Layout:

* ``functions``  -- Column builders: UTF-8 repair, prefixing, JSON and Avro encoding.
* ``sources``    -- the message frame, captured topics, tables viewed as topics, Kafka.
* ``operators``  -- DataFrame operators: de-duplication, registry lookups,
                    delivery and offset analytics, payload profiles.
* ``streaming``  -- sinks, fan-out, console tap and the four streaming jobs.
* ``plans``      -- ready-made jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
