"""Generic DataFrame operators, independent of hosts, files and events.

Each is designed for skewed inputs, where a single key may account for a large share of the rows.
"""
