"""Jobs that keep the warehouse tables up to date: builds, snapshots and repairs."""
