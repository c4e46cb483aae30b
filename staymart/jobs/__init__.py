"""Job entry points. Every public function takes a session and `data_dir`, and returns a DataFrame.

`data_dir` contains the input tables as `<name>.parquet`. Jobs that write output take `output_dir`,
which defaults to a new directory under `spark.checkpoint.dir`.
"""
