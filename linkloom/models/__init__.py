"""Models trained on ranks and link structure."""
