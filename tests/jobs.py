"""Look up a job function by its name in the job modules."""

from __future__ import annotations

from quarry.plans import experiment, history, listings, reading, rides
from quarry.streaming import new_users, trip_mart

JOB_MODULES = (listings, reading, history, experiment, rides, trip_mart, new_users)


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
