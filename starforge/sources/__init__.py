"""Readers for raw inputs, always with declared schemas."""

from starforge.sources.tables import read_raw

__all__ = ["read_raw"]
