"""Multi-step pipelines: the full model rebuild, the key checks and the weekday refresh."""
