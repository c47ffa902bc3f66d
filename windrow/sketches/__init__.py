"""Sketch-based monitors that trade bounded error for small, mergeable state."""
