"""Score and verdict expressions.

Stand-in scores replace a trained model where a job's answer must be fixed: the score of
version v is x / (x + 0.15), where x is a causal feature rounded half-up to six places and
floored at 0. Version v uses the rolling mean when v mod 3 = 1, the rolling standard
deviation when v mod 3 = 2 and the baseline distance when v mod 3 = 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature used by a stand-in version, keyed by version mod 3.
STANDIN_FEATURE_BY_MOD = {1: "rolling_mean_1h", 2: "rolling_std_1h", 0: "deviation_from_baseline"}
STANDIN_SCALE = 0.15
# Added before half-up rounding so that values sitting on a rounding tie, which different
# summation orders leave a few ulps to either side, round the same way every time.
ROUNDING_GUARD = 1e-11
# Stands for infinity in a score, whose limit it reaches.
LARGEST = 1e300
RISK_THRESHOLD = 0.50


def round_half_up(col: Column, places: int, guard: float = ROUNDING_GUARD) -> Column:
    """Round half-up to ``places`` decimals, robust to last-bit noise at ties."""
    return F.round(col + F.lit(guard), places)


def standin_feature(version: int) -> str:
    """Name of the causal feature that stand-in version ``version`` scores."""
    return STANDIN_FEATURE_BY_MOD[version % 3]


def standin_score(feature: Column) -> Column:
    """x / (x + 0.15) with x = max(0, feature rounded half-up to 6 places).

    A missing feature, NULL or NaN, gives 0; an infinite one gives the limit, 1.
    """
    x = F.when(F.isnan(feature), F.lit(0.0)).otherwise(
        F.least(F.lit(LARGEST), F.greatest(F.lit(0.0), round_half_up(feature, 6))))
    x = F.coalesce(x, F.lit(0.0))
    return x / (x + F.lit(STANDIN_SCALE))


def standin_score_for_mod(mod3: Column) -> Column:
    """Stand-in score of a row whose version has ``mod3`` = version mod 3."""
    return (F.when(mod3 == 1, standin_score(F.col("rolling_mean_1h")))
            .when(mod3 == 2, standin_score(F.col("rolling_std_1h")))
            .otherwise(standin_score(F.col("deviation_from_baseline"))))


def risk_score(risk: Column) -> Column:
    """The reply's risk: rounded half-even to four places."""
    return F.bround(risk, 4)


def verdict(risk: Column, threshold: float = RISK_THRESHOLD) -> Column:
    """'anomaly' when the unrounded risk reaches the threshold, else 'normal'."""
    return F.when(risk >= F.lit(threshold), F.lit("anomaly")).otherwise(F.lit("normal"))
