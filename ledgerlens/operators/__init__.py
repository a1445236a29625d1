"""Analytics operators: pure DataFrame -> DataFrame functions.

Every operator takes its input DataFrames plus explicit keys, addresses and
time bounds; nothing reads the clock, so results repeat.
"""
