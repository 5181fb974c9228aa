"""Models of instrument price movements."""
