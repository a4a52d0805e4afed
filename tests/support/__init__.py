"""Helpers for building inputs and comparing results."""
