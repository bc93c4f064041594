"""Structured Streaming versions of the ingest and enrichment steps.

Every query keeps its progress in a checkpoint folder and writes through a
sink that commits each micro-batch once (Spark's file sink log, or a
``foreachBatch`` writer that overwrites a folder named by the batch id), so a
query can be stopped, lose executors, and restart without losing or repeating
rows.
"""
