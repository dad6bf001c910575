"""Models trained on reviews and map tags to predict what the two fixed rules can't determine."""
