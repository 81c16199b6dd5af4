"""Readers and writers: raw readings, the meter registry, requested hours, results."""
