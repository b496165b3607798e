"""Data sources and sinks: landing directories, extracts and the layered store."""
