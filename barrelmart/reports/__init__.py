"""Reports for the three dashboard pages: crude output, Brent and pump prices."""
