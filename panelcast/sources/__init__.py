"""Declared schemas, raw readers, validation with quarantine, and CSV sinks."""
