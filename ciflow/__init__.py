"""ciflow: keyed event logs of a continuous-integration service, processed with Spark.

The service receives webhooks, project create requests and builds as records in
append-only logs (key, value, log_partition, log_offset, ts).  This package turns
those logs into tables and keeps derived state up to date:

* ``ciflow.functions``  - column expressions: strict JSON payload decoding and
  encoding, form validation.
* ``ciflow.sources``    - log readers and writers for batch and streaming.
* ``ciflow.operators``  - reusable DataFrame operators: latest value per key,
  skew-safe ordered numbering and running maxima, connected components, sketches.
* ``ciflow.plans``      - batch jobs over the service's tables.
* ``ciflow.streaming``  - Structured Streaming jobs with state that survives restarts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
