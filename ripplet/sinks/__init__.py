"""Idempotent per-batch tables, snapshots, file, Kafka and partition writers."""
