"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the tables defined in ``sources.tables``. Queries that also write data take
an ``output`` path, which defaults to a scratch directory kept for the lifetime of the application.
In all results, ``id`` is a ``line_id`` where ``source`` is 'bing' and a ``way_id`` otherwise.
Lengths and areas are planar, in Web Mercator metres.
"""
