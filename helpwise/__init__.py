"""helpwise: help-centre deflection analytics on Spark.

The library answers one question at scale: did reading an FAQ article stop a
visitor from filing a support ticket?  Raw activity lines are cleaned into
typed reads and tickets, each visitor's events are put in event-time order,
the last read before a ticket or a silence is scored as a failed or a
successful deflection, and the verdicts are rolled up per article and time
window.  Everything is expressed as DataFrame plans (batch) or Structured
Streaming queries (incremental), so Catalyst and Tungsten pick the physical
strategy and the work spreads over the whole cluster.
"""

from helpwise.params import ScoringParams

__all__ = ["ScoringParams"]
