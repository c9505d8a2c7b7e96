"""Reusable DataFrame operators: share estimates, rate conversion, period fills, latest rows."""
