"""Reusable DataFrame operators: range statistics, top-n, ordered numbering,
trailing lookbacks, interval flags, the regular grid and dataset splits."""
