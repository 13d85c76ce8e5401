"""Spark jobs that show how user experience changed between two versions of a website."""

from sitedelta.settings import Site, Versions

__all__ = ["Site", "Versions"]
