"""Job names for the command-line runner."""

from __future__ import annotations

from gustline.plans import ingest_jobs, model_jobs, sink_jobs, stats_jobs, stream_jobs

_MODULES = (ingest_jobs, stats_jobs, stream_jobs, sink_jobs, model_jobs)


def jobs() -> dict:
    """Every ``<name>_job`` function of the job modules, by name."""
    out = {}
    for m in _MODULES:
        for attr in dir(m):
            if attr.endswith("_job") and callable(getattr(m, attr)):
                out[attr[: -len("_job")]] = getattr(m, attr)
    return out
