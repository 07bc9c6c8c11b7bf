"""Spark-native degradation analytics and remaining-useful-life prediction for cycled assets.

The library turns raw per-sample sensor readings of batteries (or any asset that wears out over
charge/discharge cycles) into per-cycle features, health labels, fleet reports and an exact
k-nearest-neighbour regressor, all as lazy Spark DataFrame plans.
"""

from cyclelife.spec import BATTERY, ReadingSpec

__all__ = ["BATTERY", "ReadingSpec"]
