"""Readers for transfer tables, text files and streams, always with a fixed schema."""
