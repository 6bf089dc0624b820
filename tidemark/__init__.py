"""tidemark: market-tick and social-feed analytics as composable Spark DataFrame jobs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the work.  Jobs in
``tidemark.plans`` read the landed tables from a folder and compose operators;
``tidemark.streaming`` runs the same operators on Structured Streaming.
"""

__version__ = "0.1.0"
