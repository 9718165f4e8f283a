"""End-to-end jobs that chain operators, write the results and report metrics.

Each job writes to named subdirectories of its output directory and overwrites only those.
"""
