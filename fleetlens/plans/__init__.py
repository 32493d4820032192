"""Analytical queries, each a function that takes a snapshot and returns a DataFrame.

Every query takes ``(spark, source)``, where ``source`` is a snapshot directory or an open
:class:`~fleetlens.sources.snapshot.Snapshot`. Agents sometimes resend an event under a new ID; these duplicates are
counted unless a query says otherwise. The ``sql`` directory has plain SQL reference implementations for the tests.
"""
