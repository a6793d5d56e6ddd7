"""Structured Streaming: file, Kafka and socket sources, per-batch sinks, and
the stateful order and word-count streams."""
