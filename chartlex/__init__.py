"""chartlex: Spark-native batch and streaming jobs for daily music charts and text corpora.

The package is a set of composable PySpark building blocks:

* ``chartlex.functions`` -- ``Column -> Column`` expressions (trimming, tokenizing,
  quote stripping, month labels, float rendering, report sentences).
* ``chartlex.sources`` -- readers and writers (text lines with line numbers, quoted
  CSV fields, key/value text output).
* ``chartlex.operators`` -- ``DataFrame -> DataFrame`` operators (filters, token
  explosion, counting, arg-max, mergeable summaries, ordering, sketches).
* ``chartlex.plans`` -- end-to-end jobs over whole tables and folders.
* ``chartlex.streaming`` -- Structured Streaming versions of the jobs.

Everything runs as Spark SQL expressions planned by Catalyst; Python code only
builds plans.
"""

__version__ = "0.1.0"
