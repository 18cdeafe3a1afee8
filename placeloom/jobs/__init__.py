"""Built-in jobs over a folder of Parquet tables: `job(spark, data_dir)` returns a DataFrame.

Jobs that write output also accept `output_dir`, which defaults to a new folder under
`spark.checkpoint.dir`. No job modifies `data_dir`.
"""
