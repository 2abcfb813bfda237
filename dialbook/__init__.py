"""Spark reports, data maintenance and models for a telemarketing firm's calls, staff and sales."""

__version__ = "0.1.0"
