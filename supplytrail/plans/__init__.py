"""Multi-step work: mart builds, loads, archive, publishing, stored state and the daily run."""
