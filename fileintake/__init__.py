"""fileintake: Spark jobs that ingest, check and summarise uploaded data files.

The library works on four kinds of input held as tables: a manifest of uploaded
files (``upload_files``), the physical lines of sales CSV files (``csv_lines``)
and log files (``log_lines``), and the text of activity JSON documents
(``activity_docs``).  Around them sit a run history with stored text reports
(``run_history``), requested history edits (``history_edits``), paired timings
(``timing_pairs``) and progress events (``file_progress``).

Every operator is a function from DataFrames to DataFrames, so batch jobs,
streaming jobs and tests share the same transforms.  Functions in
``fileintake.plans`` read the tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
