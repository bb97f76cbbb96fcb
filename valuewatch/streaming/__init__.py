"""Structured Streaming jobs.

Each job reads a stream, incrementally updates a table in its output directory, and returns that table when it stops.
Restarting with the same output directory resumes from the checkpoint. `Pace` controls how long a job runs.

These tables accept arbitrarily late data, so no watermark could close a window and a state store would grow without
bound. Running aggregates are therefore stored in the tables themselves, and each micro-batch rewrites only the
affected date partitions. Only the append-only feed in `export` limits lateness, and writes late rows separately.
"""
