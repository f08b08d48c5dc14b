"""Sketches and statistical models for cases where an exact answer is unnecessary or unavailable."""
