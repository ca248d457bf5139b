"""Default parameters of the anomaly-scoring job.

Every operator takes these as keyword arguments, so a caller can change one
without touching code.
"""

from __future__ import annotations

# Midday fitting window, as fractions of the day (inclusive on both ends).
WINDOW = (0.3, 0.7)
# Highest variability of a sample under sunny / stable skies (inclusive).
MAX_VARIABILITY = 0.05
# Sky-variability index below which a sample counts as clear (strict).
CLEAR_BELOW = 1.0
# Fewest counted samples for a ratio or variability day to yield features.
MIN_SAMPLES = 1000
# First and last baseline (training) day, inclusive.
TRAIN_DAYS = (30.0, 60.0)
# Instrument channels, in feature-table order.
CHANNELS = (1, 2, 3, 4, 5, 6)
# Admissible angular frequency of the daily cosine curve, in radians per day fraction.
OMEGA_BOUNDS = (1.0, 12.0)
# Day 1 is 2025-01-01; day d ends at EPOCH + d days.
EPOCH = "2025-01-01 00:00:00"
# Label of the baseline model.
LABEL = "amplitude_1"

FIT_FEATURES = ("amplitude", "omega", "phase", "fit_error")
RATIO_FEATURES = ("ratio_mean", "ratio_std")
VARIABILITY_FEATURES = ("variability_mean", "variability_std")


def feature_columns(channels=CHANNELS) -> list[str]:
    """The 38 feature names in table order: fit values grouped by feature, then
    ratio statistics, then the two variability statistics."""
    cols = [f"{f}_{c}" for f in FIT_FEATURES for c in channels]
    cols += [f"{f}_{c}" for f in RATIO_FEATURES for c in channels]
    cols += list(VARIABILITY_FEATURES)
    return cols


def predictor_columns(label: str = LABEL, channels=CHANNELS) -> list[str]:
    """The features other than the label, in the order the model frame uses:
    per channel its fit values, then per channel its ratio statistics, then
    the variability statistics."""
    cols = [f"{f}_{c}" for c in channels for f in FIT_FEATURES]
    cols += [f"{f}_{c}" for c in channels for f in RATIO_FEATURES]
    cols += list(VARIABILITY_FEATURES)
    return [c for c in cols if c != label]
