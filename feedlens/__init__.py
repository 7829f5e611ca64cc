"""feedlens: product analytics and online experiments on Spark.

The library turns the event tables of a social app with a news feed and a
messenger into daily metric tables, morning reports and experiment verdicts.
Every operator takes DataFrames and returns a DataFrame; nothing is collected
to the driver except bounded, parameter-sized values (quantile boundaries of a
fixed count, group sizes).

Subpackages:

- ``sources``: declared schemas, table readers, the slice-table sink.
- ``functions``: Column expressions (UTC days, half-even rounding, p-values,
  seeded uniforms and Poisson weights, report text).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: runnable jobs over an event store directory, one per query.
- ``streaming``: Structured Streaming forms of the daily tables.
"""

__version__ = "0.1.0"
