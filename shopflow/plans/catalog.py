"""Every batch job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import (count_messages, event_files, partials, reports, shop_events,
                            shop_reports, streams, topic_messages)

_MODULES = [shop_events, shop_reports, topic_messages, count_messages, partials, reports, event_files, streams]
# helpers in these modules that take (spark, tables_dir) but are not jobs
_NOT_JOBS = {"median_seq"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for module in _MODULES:
        for name in getattr(module, "__dict__"):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in _NOT_JOBS
                    and getattr(fn, "__module__", None) == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")):
                found[name] = fn
    return dict(sorted(found.items()))
