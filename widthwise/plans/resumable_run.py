"""A checkpointed full load that can be resumed after an interruption at any point."""

from collections.abc import Callable

from widthwise.operators.layers import RunStamp
from widthwise.plans.lake import Lake
from widthwise.sources import storage
from widthwise.sources.collection import Collection
from widthwise.sources.feed import Feed


def resume_run(
    lake: Lake, open_feed: Callable[[], Feed], collection: Collection, stamp: RunStamp
) -> list[str]:
    """Execute this run's pending stages and return their names.

    A stage is complete once its marker file exists. Rerunning an incomplete stage overwrites its
    partial output, and the feed is opened only if the bronze stage is still pending.
    Exceptions propagate to the caller.
    """
    stages = {
        "bronze": lambda: lake.ingest(open_feed(), stamp),
        "silver": lake.write_silver,
        "gold": lake.write_gold,
        "export": lambda: lake.export(collection, stamp),
    }
    marker_dir = f"{lake.root}/_runs/{stamp.run_id}"
    completed_stages = storage.list_names(lake.spark, marker_dir)
    pending_stages = [name for name in stages if name not in completed_stages]
    for name in pending_stages:
        stages[name]()
        storage.create_text_atomically(
            lake.spark, f"{marker_dir}/{name}", stamp.started_at.isoformat()
        )
    return pending_stages
