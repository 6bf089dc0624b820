"""Structured Streaming forms of the jobs.

Streams read landing folders (files appended in arrival order, as a topic
consumer or a relay writes them); on a cluster the same readers take a Kafka
source.  Stateful jobs keep their state in versioned tables under the
checkpoint folder and write each micro-batch's output under its batch id, so a
retried or restarted batch rewrites exactly what it wrote before.
"""
