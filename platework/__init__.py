"""Build image datasets from annotated culture-plate photographs and analyse the related tables.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` handles I/O,
``jobs`` and ``streaming`` provide end-to-end pipelines, and ``plans`` defines named queries over
a directory of Parquet tables.
"""

__version__ = "0.1.0"
