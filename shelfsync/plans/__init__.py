"""Runnable jobs and reports over one catalogue snapshot folder.

Every public function here takes ``(spark, folder)``, reads the snapshot's Parquet tables
from ``folder`` and returns a lazy DataFrame; nothing is collected. The run parameters
(windows, ``as_of``, limits) are the module-level defaults of ``shelfsync.plans.params``
and can be overridden by calling the operators in ``shelfsync.operators`` directly.
"""
