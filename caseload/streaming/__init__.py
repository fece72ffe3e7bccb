"""Structured Streaming jobs that update results incrementally as files arrive.

They use the same operators as the batch jobs, so their final results equal the batch results.
"""
