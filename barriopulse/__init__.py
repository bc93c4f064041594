"""barriopulse: neighbourhood audience analytics over geolocated app pings, on Spark.

Layers:
  Bronze  decoded topic messages, partitioned by event hour
  Silver  validated, deduplicated pings with calendar fields, user attributes
          and the neighbourhood that contains each point
  Gold    audience metrics per neighbourhood and rule-based campaign ideas

Every transformation is a ``DataFrame -> DataFrame`` function; I/O lives in
``barriopulse.sources`` and the layer runs in ``barriopulse.plans``.
"""

from barriopulse.settings import PipelineSettings

__all__ = ["PipelineSettings"]
