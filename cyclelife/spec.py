"""Column names and fixed parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReadingSpec:
    """Names of the columns of a raw readings table.

    The defaults are the battery names. Any cycled asset fits by naming its own unit, cycle, time,
    channel and capacity columns.
    """

    unit: str = "Battery_ID"
    cycle: str = "Cycle_Number"
    time: str = "Time_Seconds"
    channels: tuple[str, ...] = ("Voltage_V", "Current_A", "Temperature_C")
    capacity: str = "Capacity_Ah"

    @property
    def required(self) -> tuple[str, ...]:
        """The reading columns every input must carry, in table order."""
        return (self.unit, self.cycle, self.time, *self.channels, self.capacity)

    @property
    def double_columns(self) -> tuple[str, ...]:
        return (self.time, *self.channels, self.capacity)

    @property
    def time_max(self) -> str:
        return f"{self.time}_max"

    def channel_stats(self) -> list[str]:
        """Per-cycle channel statistic columns in output order."""
        return [f"{c}_{s}" for c in self.channels for s in ("mean", "std", "min", "max")]

    def cycle_value_columns(self) -> list[str]:
        """The 14 value columns of a per-cycle feature row."""
        return [self.time_max, *self.channel_stats(), self.capacity]

    def feature_columns(self) -> list[str]:
        """The 18 model features, in modelling order."""
        return [
            self.cycle,
            *self.cycle_value_columns(),
            INITIAL_CAPACITY,
            SOH,
            NORMALIZED_CYCLE,
        ]

    def labelled_columns(self) -> list[str]:
        """The 21 columns of the labelled cycle table, in order."""
        return [
            self.unit,
            self.cycle,
            *self.cycle_value_columns(),
            INITIAL_CAPACITY,
            SOH,
            EOL_CYCLE,
            RUL,
            NORMALIZED_CYCLE,
        ]


BATTERY = ReadingSpec()

INITIAL_CAPACITY = "Initial_Capacity_Ah"
SOH = "SOH_Percent"
EOL_CYCLE = "EOL_Cycle"
RUL = "RUL_Cycles"
NORMALIZED_CYCLE = "Normalized_Cycle"

# Default end-of-life ratio: a cell is worn out at 80% of its initial capacity.
DEFAULT_EOL_RATIO = 0.80
# Hold-out settings of the model: seed, test share and number of cross-validation folds.
SEED = 42
TEST_SHARE = 0.2
N_FOLDS = 5
# The published winning model setting.
BEST_METRIC = "manhattan"
BEST_K = 3
BEST_WEIGHTS = "distance"
# Dashboard limits: how many correlations and leaderboard rows are shown.
TOP_CORRELATIONS = 8
LEADERBOARD_ROWS = 12
# End-of-life ratios the dashboard slider offers, in hundredths: 0.70 to 0.90.
EOL_RATIO_PERCENTS = tuple(range(70, 91))
