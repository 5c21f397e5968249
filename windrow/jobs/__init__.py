"""Job entry points, parameterized by their input and output addresses.

Batch jobs run when called. Streaming jobs return a `StreamJob` that has not been started.
"""
