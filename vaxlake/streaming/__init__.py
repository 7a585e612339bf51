"""Structured Streaming jobs over arriving report files and series documents.

Every job keeps its progress and state in a checkpoint folder, writes through a sink
that commits each micro-batch exactly once (or idempotently), and can be stopped and
restarted from that checkpoint without loss or duplicates.
"""
