"""End-to-end jobs: read a folder of trip tables, run operators, write results.

Each job is a function ``(spark, base_dir, ...)`` returning a DataFrame. The
folder holds one Parquet table per entity (``users``, ``stations``, ``trips``,
``trip_events``, ``trip_docs``, ``run_timings``), read under declared schemas.
Jobs that store data write into a fresh folder inside the session's shared
checkpoint folder unless given a target, and return what they wrote as read back.
"""
