"""Region-agnostic DataFrame operators."""
