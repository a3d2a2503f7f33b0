"""Merge typed change logs and analyze the history that the merged tables do not retain."""
