"""Tests for the corpus operators. All texts, pages and vectors here are synthetic."""
