"""Readers and writers: raw readings, CSV uploads, stage tables and saved models."""
