"""Run Structured Streaming queries as jobs that can stop, resume, drain and replay."""
