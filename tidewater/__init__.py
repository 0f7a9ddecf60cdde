"""tidewater: layered, incremental reporting over payment transactions and customer records.

Landing files are ingested into typed bronze tables with a rescued-data column, validated into
silver change tables, folded into slowly changing dimension tables (type 1 for customers, type 2
for transactions) and summarised into gold reports.  Parameter, run-log and status-message tables
surround the flow.  Everything is expressed with Spark DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
