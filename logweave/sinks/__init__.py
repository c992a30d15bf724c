"""Sinks: text reports and the address index."""

__all__ = []
