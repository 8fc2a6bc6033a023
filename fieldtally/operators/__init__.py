"""Skew-tolerant DataFrame operators that stay parallel when a hot key holds a large share of the rows."""
