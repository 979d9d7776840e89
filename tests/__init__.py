"""Tests for the candleflow library."""
