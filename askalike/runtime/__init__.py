"""Runtime utilities for all jobs: shared storage, intermediate tables and parallelism."""
