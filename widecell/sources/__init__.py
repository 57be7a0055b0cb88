"""Delimited sources: files on a file system and tables of landed lines."""
