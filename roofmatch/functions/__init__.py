"""Column functions for geometry, the tile grid and the file formats.

They take column names or SQL expressions and return columns. Most are native Spark expressions.
Those that need pairwise edge comparisons are Arrow UDFs: see ``batches``.
"""
