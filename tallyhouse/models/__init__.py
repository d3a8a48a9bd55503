"""Models trained on ledger data. Training and scoring are distributed and deterministic."""
