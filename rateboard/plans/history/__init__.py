"""Quote history storage and maintenance."""
