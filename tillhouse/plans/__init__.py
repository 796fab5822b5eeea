"""Jobs that build, update and export warehouse tables."""
