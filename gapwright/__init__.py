"""Profile, repair, publish and compare university rankings and education statistics on Spark.

``functions``, ``operators`` and ``models`` work on any table. ``plans`` (reports), ``jobs``
(batch jobs that write output) and ``streaming`` apply them to the datasets declared in ``sources``.
"""

__version__ = "0.1.0"
