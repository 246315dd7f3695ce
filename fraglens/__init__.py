"""fraglens: weekly package continuity-risk analytics on Spark.

Every step is a DataFrame -> DataFrame transformation made of Spark's built-in
functions.  ``fraglens.plans.weekly`` wires the steps into the weekly job;
``fraglens.plans.queries`` exposes each result as a function of
``(spark, tables_dir)``.
"""

from fraglens.config import ScoringConfig, DEFAULT_CONFIG

__all__ = ["ScoringConfig", "DEFAULT_CONFIG"]
