"""Admission-level analyses that need a finer grain than the fact table provides."""
