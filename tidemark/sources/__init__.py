"""Readers and writers: landed tables, directory or Kafka topics, archives."""
