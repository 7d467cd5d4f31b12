"""End-to-end jobs: each reads a folder of tables and returns a result DataFrame.

Every job takes (spark, folder), where folder holds aqi_readings, aqi_feed,
monitor_sites and state_areas as Parquet. Jobs with a reference SQL text
carry it as a module constant beside the job, written for DuckDB over the
same tables registered as views under their names; the tests compare both.
"""
