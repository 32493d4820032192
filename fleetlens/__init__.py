"""Health checks and policy analytics for application allow-listing fleets, on Apache Spark.

:mod:`fleetlens.queries` lists every query and job. Run ``python -m fleetlens --help`` for CLI usage.
"""
