"""Issue triage models trained on the tracker's historical data."""
