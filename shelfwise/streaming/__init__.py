"""Structured Streaming jobs: landed files and rating history processed as they arrive.

Every job keeps its progress in a checkpoint folder and writes through foreachBatch into
tables whose micro-batch output is replaced as a whole on replay, so a job stopped at any
point and started again with the same checkpoint neither loses nor repeats a row.
"""
