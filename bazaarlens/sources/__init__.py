"""Readers, feed page parsing, snapshots and sinks."""
