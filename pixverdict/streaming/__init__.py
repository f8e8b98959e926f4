"""Structured Streaming jobs.

A job takes a session, the folder of the input tables and an output folder. By default it works off what has
arrived, stops and returns its report; run again with the same output folder, it carries on where it stopped.
"""
