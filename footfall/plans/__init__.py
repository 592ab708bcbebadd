"""Report pipelines and request handling built from the operators."""
