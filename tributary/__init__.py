"""tributary: change-data-capture ingestion and sliced table replication on Spark.

The package turns messy landed change files into a change log and a current-state
stage table, and copies large source tables in balanced range slices with
incremental watermarks. Every operator is a function over DataFrames or Columns,
so Catalyst plans and distributes the work.

Subpackages:
    functions   Column expressions: payload repair, canonical JSON, timestamps.
    sources     Readers: landed lines, delimited and envelope parsing, manifests,
                archives, sliced JDBC reads.
    operators   DataFrame transformations: CDC rules, audit, slicing, watermarks,
                catalog planning, query-log lineage.
    plans       Multi-step runs that write their outputs: a CDC run, replication.
    streaming   Structured Streaming drivers for landing folders.
    jobs        Ready-made jobs over a folder of tables, one per report or run.
"""

__version__ = "0.1.0"
