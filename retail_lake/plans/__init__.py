"""The stages that build the lake (ingest, explore, clean, transform and report) and the jobs that update it."""
