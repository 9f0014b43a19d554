"""Readers of the stored tables and decoders of landed feed pages."""
