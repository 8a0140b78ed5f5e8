"""Models trained on planning history."""
