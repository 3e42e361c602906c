"""Keep the hourly demand table in sync with the rides table."""

from kerbflow.operators.demand import hourly_demand
from kerbflow.sources.pointer import parse_partition_value
from kerbflow.sources.store import RideStore


def rebuild_hourly_demand(store: RideStore) -> None:
    """Recompute the full rollup. Readers see the previous version until the new one is committed."""
    folders = store.rides.folders()
    rollup = hourly_demand(store.rides.read_folders(folders))
    store.hourly_demand.replace(rollup, ride_folders=folders)


def refresh_hourly_demand(store: RideStore) -> None:
    """Recompute only the day partitions whose rides changed since the rollup was last written.

    The rollup tracks which ride folders it has processed, so one refresh covers any number of
    loads and corrections, including those interrupted before their own refresh.
    """
    folders = store.rides.folders()
    processed_folders = store.hourly_demand.progress("ride_folders", [])
    if changed_days := {
        parse_partition_value(folder) for folder in {*folders} ^ {*processed_folders}
    }:
        rollup = hourly_demand(store.rides.read(changed_days))
        store.hourly_demand.replace(rollup, changed_days, ride_folders=folders)
