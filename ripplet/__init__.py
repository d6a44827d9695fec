"""ripplet: batch and streaming text, lookup, device, ad and event analytics on Apache Spark.

Every job is a plain DataFrame -> DataFrame function, or a Structured Streaming query
built from such functions. Sub-packages:

- ``functions``  column expressions (tokenizing, strict parsing, tick arithmetic)
- ``sources``    readers for tables, text files, JSON/delimited records, JDBC, Kafka,
                 sockets and a custom offset-based stream source
- ``operators``  relational building blocks (word counts, lookups, people/salary
                 records, UDF/UDAF surface, distributed running totals)
- ``streaming``  streaming operators (windows, joins, deduplication, keyed state,
                 progress logging) and the runner that drives queries to completion
- ``sinks``      idempotent per-batch tables, snapshots, file/Kafka/partition writers
- ``plans``      end-to-end jobs that bind sources, operators and sinks to a folder
                 of tables
"""

__version__ = "0.1.0"
