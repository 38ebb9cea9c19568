"""tidewater: a PySpark lakehouse for personal-activity data.

Raw landing tables (listening polls, gaming fetches, code-hosting events,
health and workout exports, GPS uploads, geocoding responses and screen-time
reports) are turned into keyed, partitioned activity tables with lazy
``DataFrame -> DataFrame`` operators. Every operator is a Spark plan: nothing
is collected to the driver and nothing loops over days or devices in Python.
"""

__version__ = "0.1.0"
