"""Multi-step batch jobs: ingest runs, store refreshes, incremental replays, load tests."""
