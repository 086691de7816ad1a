"""End-to-end dry runs of each job against a scratch copy of its target.

Each dry run (a "rehearsal") is a named query taking `(spark, data_dir)`. It shows what the job
would write to its target without modifying the data folder.
"""
