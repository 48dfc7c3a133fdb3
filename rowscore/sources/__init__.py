"""Readers and writers: request, result and log tables, files on shared storage."""
