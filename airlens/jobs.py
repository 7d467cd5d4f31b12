"""Catalogue of the end-to-end jobs by name."""

from airlens.plans import cleaning, exports, feed, forecasts, quality, reports, sites, streams

_MODULES = (cleaning, reports, quality, feed, forecasts, exports, sites, streams)


def catalogue() -> dict:
    """Job name -> function of (spark, folder), for every public job of the plans modules."""
    jobs = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
