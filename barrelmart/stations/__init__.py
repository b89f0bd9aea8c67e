"""Station identity resolution, location validation and competitor analysis."""
