"""A PySpark warehouse for blockchain activity and coin market data.

Data is read by ``sources``, loaded into keyed tables by ``ingest``, transformed into a star schema by
``models``, validated by ``quality`` and consumed by the reports in ``analytics``. ``plans`` and
``streaming`` orchestrate these steps as scheduled and streaming jobs. ``functions`` and
``operators`` provide shared column expressions and DataFrame transformations.
"""
