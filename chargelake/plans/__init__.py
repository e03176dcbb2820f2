"""Data lake jobs: the source feed, the three layers, orchestration and storage maintenance."""
