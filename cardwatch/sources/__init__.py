"""Readers and writers: table sources, the raw message stream, and the table sinks."""
