"""Structured Streaming versions of the clean tables and reports.

Streams read a folder of Parquet files in arrival order, keep their progress in a checkpoint
folder, and store what they receive once per micro-batch (see :mod:`shoplens.sources.parts`).
"""
