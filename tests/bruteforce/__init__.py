"""Brute-force Python reference queries that share no code or algorithms with the library."""
