"""Storage for data shared between jobs: scratch tables and commit-based stores."""
