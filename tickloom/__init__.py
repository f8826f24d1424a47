"""tickloom: price-series forecasting and direction classification on Spark.

The package turns vendor OHLCV bar records into clean, scaled series, cuts them
into sliding-window samples, splits and batches them reproducibly, scores and
trains recurrent, N-BEATS and Transformer forecasters as NumPy kernels inside
Arrow-batched Spark tasks, trains MLlib random forests for direction
classification, and reports data quality, losses and classification metrics as
DataFrames.

Subpackages:

* ``sources``   declared schemas, table readers and the typed table generator
* ``functions`` column-expression helpers (keyed random draws, text, time)
* ``operators`` DataFrame-in, DataFrame-out building blocks
* ``nets``      NumPy forward and backward kernels of the forecasters
* ``plans``     end-to-end jobs and named queries over a table folder
* ``streaming`` Structured Streaming jobs over arriving bar records
"""

__version__ = "0.1.0"
