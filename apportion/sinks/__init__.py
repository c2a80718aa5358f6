"""Table and report sinks."""
