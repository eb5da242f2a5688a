"""Readers: the tables of a data folder, landed files as a stream, Kafka and exported records."""
