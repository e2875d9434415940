"""Readers and sinks: tables, text files, control files, uploads and document collections."""
