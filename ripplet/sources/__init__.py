"""Readers: Parquet tables and streams, text and record files, JDBC, Kafka, sockets, custom feeds."""
