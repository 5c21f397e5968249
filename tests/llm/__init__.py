"""Tests for the corpus operators. All generated texts, pages and labels are synthetic."""
