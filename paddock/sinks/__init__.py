"""Sinks: folder and table writers, partition replacement."""
