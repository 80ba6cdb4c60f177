"""A lease-based lock that allows one active run per warehouse."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from citylens.sources.control_files import ControlFolder
from citylens.sources.warehouse import Warehouse


class RunInProgress(RuntimeError):
    """Raised when another run holds the warehouse lock."""


@contextmanager
def exclusive_run(warehouse: Warehouse, lease_seconds: float = 300.0) -> Iterator[None]:
    """Lock the warehouse for the duration of the ``with`` block, or raise ``RunInProgress``.

    Each run writes its own lease file before checking for others, so two runs can never both acquire the lock.
    A heartbeat renews the lease while the run is active. A killed run's lease expires and needs no cleanup.
    """
    lease_folder = ControlFolder(warehouse.spark, warehouse.path("_runs"))
    run_id = uuid.uuid4().hex
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            lease_folder.write(run_id, "running")

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    lease_folder.write(run_id, "running")
    heartbeat.start()
    try:
        renewal_times = lease_folder.modified()
        now = renewal_times.pop(run_id)
        if any(
            now - renewed_at < lease_seconds for renewed_at in renewal_times.values()
        ):
            raise RunInProgress(f"another run is active in {warehouse.root}")
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        lease_folder.withdraw(run_id)
