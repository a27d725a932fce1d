"""Jobs: each reads the source tables from a folder, runs its plan and returns a DataFrame.

Every job has the signature ``job(spark, source_dir, ...)``.  Jobs that publish tables
write them into a :class:`~vinlake.plans.warehouse.Warehouse` (by default a fresh
folder under ``spark.checkpoint.dir``) and return what they read back.
"""
