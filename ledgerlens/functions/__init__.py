"""Column-level building blocks: document parsing, metrics and labels."""
