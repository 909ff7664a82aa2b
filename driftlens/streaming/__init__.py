"""Structured Streaming monitors: landing-folder CSV feeds and frame streams.

Every query keeps a checkpoint, so a restart resumes after the last committed
micro-batch; every sink writes a micro-batch's output to its own partition
with dynamic partition overwrite, so a retried batch replaces what it wrote.
"""
