"""The result of a job that changes data.

A changing job never writes while it plans.  It returns an ``Outcome``: the
rows it reports, the next version of each table it replaces, the rows it
appends to log tables (audit trail, tracking, access log, ...) and its
rejects.  ``stockade.sources.commit.commit_outcome`` writes all of them as
one versioned commit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class Outcome:
    result: DataFrame
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None

    def also_append(self, name: str, rows: DataFrame) -> "Outcome":
        if name in self.appended:
            self.appended[name] = self.appended[name].unionByName(rows)
        else:
            self.appended[name] = rows
        return self
