"""Operators over sightings and visits: parsing, consolidation and metrics."""
