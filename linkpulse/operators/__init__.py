"""DataFrame-level building blocks shared by the batch and streaming jobs."""
