"""stockade: logistics, stock, incident, access and audit analytics on Spark.

Every job is a function of DataFrames (or of a folder of Parquet tables) that
returns DataFrames.  Jobs that change data return the next version of each
table they touch together with audit rows and rejects; ``stockade.sources.commit``
writes such an outcome as one versioned, all-or-nothing commit.
"""

from datetime import datetime

__all__ = ["DEFAULT_AS_OF", "__version__"]

__version__ = "0.1.0"

# The run time used when a job is not given one: the last second of the data's
# activity span.
DEFAULT_AS_OF = datetime(2026, 12, 31, 23, 59, 59)
