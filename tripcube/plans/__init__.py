"""Questions, clock-based windows, audits and refresh plans built from the
cubes and sources."""
