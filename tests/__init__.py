"""Tests for the tiermart library."""
