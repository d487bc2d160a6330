"""Structured Streaming jobs that update tables incrementally as uploads arrive.

Uploads can arrive hours late and must still be processed, so watermarks cannot be used to evict state.
State is therefore stored in Parquet tables rather than in executor memory, and each micro-batch reads
and writes only the rows affected by its boxes.
"""
