"""Multi-step batch jobs that publish tables: load, booking, settlement, reports and the end-to-end workflow.

Each job takes an `output` folder, is safe to rerun after an interruption at any point, and returns a summary
read back from its output. If `output` is omitted, a new folder under `spark.checkpoint.dir` is used.
"""
