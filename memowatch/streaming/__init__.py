"""Streaming jobs whose results are unaffected by arrival order, micro-batch boundaries, late data and restarts."""
