"""Frequency operators for integer item streams.

``items`` is a DataFrame with one row per occurrence and a 64-bit column ``item``; ``freqs`` is its
histogram ``(item, freq)``. Operators that accept ``keys`` treat each key as a separate stream.
"""
