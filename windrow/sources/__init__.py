"""Data sources: text files, message topics and directories of recorded tables."""
