"""Output writers and their corresponding readers."""
