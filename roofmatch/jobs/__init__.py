"""End-to-end batch jobs that read input paths or tables and write persistent output."""
