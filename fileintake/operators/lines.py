"""Stored line tables: keeping one row per line after computing per-line results.

``csv_lines`` and ``log_lines`` hold one row per physical line, keyed by
(file_id, line_no); a line delivered twice appears as two equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fileintake.session import stored_bytes

#: Stored bytes of input for each task that looks for copies. Lines take many times more memory than compressed storage.
TASK_BYTES = 8 << 20
#: Up to so many tasks, Spark deals rows out straight to files; for more, each reading task first holds its rows in memory to sort
#: them (``spark.shuffle.sort.bypassMergeThreshold``). More are used only once each would take ``MOST_SHARES`` times the bytes above.
UNSORTED_TASKS = 200
MOST_SHARES = 4


def once_per_line(per_line: DataFrame) -> DataFrame:
    """Keep one row per (file_id, line_no) of results computed from each stored line.

    Rows equal in (file_id, line_no) are copies of one line, so anything computed
    from the line is equal across the copies and a ``distinct`` over the result
    columns keeps exactly one row per line.  Computing before deduplicating means
    only the narrow results cross the shuffle, never the text of every line.
    Nearly all lines are different, so they are dealt out by key before copies are
    looked for: a task then holds its share of the keys, not all lines of its input.
    Larger inputs are dealt to more tasks than the session's usual number, so that this share stays small.
    The result columns must not be floating point: grouping rewrites -0.0 as 0.0.
    """
    shares = stored_bytes(per_line) // TASK_BYTES
    tasks = max(min(shares, UNSORTED_TASKS), shares // MOST_SHARES)
    usual = int(per_line.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return per_line.repartition(*([tasks] if tasks > usual else []), "file_id", "line_no").distinct()
