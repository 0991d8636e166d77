"""Machine learning jobs trained on analysts' records. Models are evaluated on a time-based holdout set."""

from tieout.learning.adjustment_types import adjustment_type_model
from tieout.learning.break_risk import break_risk_model
from tieout.learning.note_themes import break_note_themes
from tieout.learning.pair_scoring import pair_scoring_model
from tieout.learning.reference_formats import reference_format_rules
from tieout.learning.resolution_time import resolution_time_model

__all__ = [
    "adjustment_type_model",
    "break_note_themes",
    "break_risk_model",
    "pair_scoring_model",
    "reference_format_rules",
    "resolution_time_model",
]
