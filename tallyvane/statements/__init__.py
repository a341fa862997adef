"""Metrics derived from stored statement lines, primarily return on invested capital (ROIC)."""
