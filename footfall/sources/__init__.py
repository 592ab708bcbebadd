"""Declared input schemas, readers, and the warehouse that jobs write to."""
