"""Readers for the metric tables, batch and streaming, with declared schemas."""
