"""Structured Streaming versions of the batch jobs, built from the same operators.

Polls are published weeks late and revised at any time, so no stream uses a watermark and late rows are never dropped.
Each stream stores its checkpoint next to the table it maintains and resumes from it.
"""
