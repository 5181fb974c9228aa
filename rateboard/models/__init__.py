"""Statistical models of instrument price movements, fitted on the quote history."""
