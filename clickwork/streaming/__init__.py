"""Structured Streaming jobs over the impression log.

Every job reads with a declared schema, keeps its progress in a checkpoint
folder and writes through an idempotent sink, so stopping and restarting at
any point neither loses nor repeats rows.
"""
