"""Models that can be fitted on data, saved and loaded."""
