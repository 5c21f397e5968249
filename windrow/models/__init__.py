"""Models trained on word counts and message counts."""
