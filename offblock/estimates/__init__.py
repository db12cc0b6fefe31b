"""Approximate aggregations using samples and sketches, with known error and bounded memory."""
