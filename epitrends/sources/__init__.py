"""Readers and writers: observation tables, delivered text lines and report files."""
