"""Ready-made analytics jobs, one module per event log.

Every job has a DataFrame form (``hot_items(behavior_df)``) and a table form
(``hot_items_job(spark, base_dir)``) that reads the Parquet tables under a
base folder. Where a job's result can be stated in plain SQL, the module holds
that statement as a ``*_SQL`` constant, used by the tests as an oracle.
"""
