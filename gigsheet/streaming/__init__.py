"""Streaming jobs that incrementally update stored tables as capture files arrive.

Each call processes the files added since the last call with the same output directory, updates
its tables and returns the main one. No job uses a watermark: the result is the same even if
captures arrive arbitrarily late, out of order or more than once.
"""
