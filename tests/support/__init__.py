"""Test data, reference implementations and comparison helpers."""
