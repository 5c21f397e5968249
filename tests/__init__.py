"""Tests for the windrow library."""
