"""Batch and streaming readers that apply explicit schemas."""
