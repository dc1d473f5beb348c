"""A Spark data mart for the hospital burden and cost attributable to a risk factor."""

from burdenmart.session import build_session
from burdenmart.sources.landing import Selection
from burdenmart.sources.store import Store
from burdenmart.study import SMOKING, DiseaseRule, Study

__all__ = ["SMOKING", "DiseaseRule", "Selection", "Store", "Study", "build_session"]
