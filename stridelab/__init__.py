"""stridelab: endurance-training analytics for many athletes on Apache Spark.

Loads and merges activity, sensor, weather and wearable records; derives per-run
features and smoothed profiles; classifies workouts with rules and clustering;
computes training trends and route density; predicts race pace; and assembles
coaching prompts as tables. Every operator is a DataFrame -> DataFrame function,
and every table carries ``athlete_id`` so one job serves all athletes at once.

Subpackages:

* ``sources``   - typed table loading, landed feed readers, table writers.
* ``functions`` - column expressions (rounding, text formats, route decoding).
* ``operators`` - the DataFrame -> DataFrame building blocks.
* ``plans``     - jobs of ``(spark, root)`` that read the stored tables and run
                  one operator chain end to end.
* ``streaming`` - Structured Streaming versions of the sync jobs.
"""

__version__ = "0.1.0"
