"""Table maintenance jobs: dimensions, upserts and change feeds."""
