"""Composed jobs: the model assembler, runnable jobs, builds and incremental refreshes."""
