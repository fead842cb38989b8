"""Readers: message-bus streams and replayed logs, landing folders of text files,
bounded line sets and the stored tables, always with fixed schemas."""
