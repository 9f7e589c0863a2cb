"""pinlake: reproducible table work on Spark.

Bounded reads and profiling of tables, versioned tables read by pinned
snapshot, SQL and DataFrame transforms recorded in a durable run ledger,
a lineage graph built from that ledger, and job-history analytics computed
from Spark event logs. Every job is a DataFrame, Spark SQL or Structured
Streaming plan; nothing is collected to the driver except small metadata.
"""

from pinlake.errors import PinlakeError

__all__ = ["PinlakeError"]
__version__ = "0.1.0"
