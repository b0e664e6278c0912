"""wakeline: vessel position analytics on Apache Spark.

The library turns raw AIS position reports into cleaned vessel tracks and finds
pairs of vessels that came close to each other in space and time, without
comparing every pair of reports. Every operator is a lazy
``DataFrame -> DataFrame`` transformation built from Spark's own functions.

Layout:

* ``wakeline.functions``  - column expressions (great-circle distance, parsing).
* ``wakeline.sources``    - readers and writers (position tables, CSV feed trees).
* ``wakeline.operators``  - table-level operators (filters, cleaning, joins, ranking).
* ``wakeline.plans``      - whole jobs composed from operators (reports, funnels).
* ``wakeline.streaming``  - Structured Streaming versions of the alerting jobs.
"""

from wakeline.settings import (
    AreaSettings,
    CleaningSettings,
    EncounterSettings,
    SupportSettings,
)

__all__ = ["AreaSettings", "CleaningSettings", "EncounterSettings", "SupportSettings"]
