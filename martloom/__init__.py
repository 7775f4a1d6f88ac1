"""Marketing and e-commerce analytics on PySpark.

``operators`` implements the analyses as DataFrame transformations, ``plans`` composes them into jobs that
read and write tables, and ``streaming`` incrementally updates some of those tables as files arrive.
"""

from martloom.settings import Run

__all__ = ["Run"]
