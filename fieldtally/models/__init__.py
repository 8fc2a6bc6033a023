"""Models trained on the billing history."""
