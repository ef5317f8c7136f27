"""Models trained on payments and importance weights."""
