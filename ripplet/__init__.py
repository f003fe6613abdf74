"""ripplet: Spark-native operators and jobs for retail, trading, sensor, login,
advertising and weather event data.

Every transform is a pure ``DataFrame -> DataFrame`` function that works on a
batch table and on a Structured Streaming source alike.  Only the modules in
``ripplet.sources`` and ``ripplet.streaming`` touch storage or start queries;
``ripplet.plans`` wires them into the jobs a data team runs.
"""

__version__ = "0.1.0"
