"""Structured Streaming jobs: replay, scoring, quarantine, alerts, accuracy, dashboard.

Each ``start_*`` function starts one checkpointed query and returns its
``StreamingQuery``. A trigger is passed as keyword arguments of
``DataStreamWriter.trigger`` (``{"availableNow": True}`` drains what is there
and stops; ``{"processingTime": "3 seconds"}`` runs on a timer; ``None`` runs
micro-batches back to back).
"""
