"""Statistical models trained on ledger data. Predictions are deterministic for a given input."""
