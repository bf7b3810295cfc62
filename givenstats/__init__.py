"""givenstats: given-name registration statistics on Spark.

Builds a star schema (names, states, registries) from national and per-state
name-count feeds, keeping births counted nationally but in no state as
residual rows, validates it, and reports counts, shares, top names, trends and
map-ready tables from it.
"""

__version__ = "0.1.0"
