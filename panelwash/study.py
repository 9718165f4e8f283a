"""Defaults for a smartphone study of mood and phone use.

Operators use these only as default arguments, so other studies can pass their own variable lists and ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

Ranges = Mapping[str, tuple[float | None, float | None]]

# Numeric variables: self-reported ratings, activity, screen use, contacts and usage in seconds per app category.
VARIABLE_CATALOGUE = (
    "mood",
    "circumplex.arousal",
    "circumplex.valence",
    "activity",
    "screen",
    "call",
    "sms",
    "appCat.builtin",
    "appCat.communication",
    "appCat.entertainment",
    "appCat.finance",
    "appCat.game",
    "appCat.office",
    "appCat.other",
    "appCat.social",
    "appCat.travel",
    "appCat.unknown",
    "appCat.utilities",
    "appCat.weather",
)
APP_VARIABLES = tuple(name for name in VARIABLE_CATALOGUE if name.startswith("appCat."))
CONTACT_VARIABLES = ("call", "sms")

# Level variables are averaged per day. All other catalogue variables are additive and are summed.
LEVEL_VARIABLES = ("mood", "circumplex.arousal", "circumplex.valence", "activity")

# Variables used in a profile's distribution plots, in its sequence plots and in the daily models, respectively.
KEY_VARIABLES = ("mood", "activity", "screen")
SEQUENCE_VARIABLES = ("mood", "activity")
MODELLED_VARIABLES = (*LEVEL_VARIABLES, "screen")

# Inclusive bounds of the mood rating, the only range that cleaning enforces by default.
MOOD_SCALE = (1.0, 10.0)
VALID_RANGES: Ranges = {"mood": MOOD_SCALE}

# Distance of Tukey's fences from the quartiles, in interquartile ranges.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class OutlierPolicy:
    """Outlier detection rules.

    A value is an outlier if its variable is in ``fenced`` and it lies more than ``k`` interquartile ranges outside
    the quartiles of its series, or if it is outside its variable's entry in ``ranges`` (``None`` means unbounded).
    With ``fenced=None``, the IQR rule applies to every variable.
    """

    fenced: Sequence[str] | None = VARIABLE_CATALOGUE
    k: float = IQR_MULTIPLIER
    ranges: Ranges = field(default_factory=lambda: dict(VALID_RANGES))

    def describe(self) -> str:
        """Return a canonical description that is identical for equivalent policies."""
        sorted_ranges = sorted(self.ranges.items())
        ranges = {
            name: [bound if bound is None else float(bound) for bound in bounds]
            for name, bounds in sorted_ranges
        }
        iqr_variables = (
            "all variables" if self.fenced is None else sorted(set(self.fenced))
        )
        return f"fences of {float(self.k)} for {iqr_variables}, ranges {ranges}"


DEFAULT_POLICY = OutlierPolicy()

# For arbitrary tables: apply the IQR rule to every variable, with no range checks.
IQR_ONLY_POLICY = OutlierPolicy(fenced=None, ranges={})
