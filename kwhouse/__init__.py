"""kwhouse: a Spark star-schema warehouse for electric-vehicle charging sessions.

The package cleans raw charging-session records, loads them into a star schema
(five dimensions and one fact), reports on the warehouse, keeps stored monthly
summaries and checks the integrity of what it wrote.  Everything runs as Spark
DataFrame jobs; see README.md for the module map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
