"""Structured Streaming jobs that incrementally update stored results as new data arrives.

Events can arrive years late and must still be counted, so no job sets a watermark. Results don't depend on
arrival order, batch sizes or restarts.
"""
