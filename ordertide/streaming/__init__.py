"""Structured Streaming jobs over the order topic.

A job is a function that takes the message stream and settings and returns its output writers.
`runner` starts any job on any topic. Each job has a matching `run_...(spark, data_dir)` function
that replays the log stored in `data_dir` through the job and reads the result back.
"""
