"""Training-data operators over a table of documents or embeddings.

Each module holds one operator with its own interface; ``jobs`` applies them to the landed tables.
Shared parts: ``words`` (word and word-window hashes), ``exchange`` (packed numpy columns through a
Spark shuffle), ``graph`` (connected components) and ``tables`` (reading and intermediate tables).
"""
