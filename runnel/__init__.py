"""runnel: stream analytics jobs written on Spark's public DataFrame API.

Every transform is a ``DataFrame -> DataFrame`` function that accepts batch
or streaming input.  ``runnel.plans`` holds the jobs that read the raw
tables (text lines, stock CSV lines, car and purchase JSON, people lines,
color and post lines, message-broker records, bands and players) and
return typed, aggregated, windowed or joined results.
"""

__version__ = "0.1.0"
