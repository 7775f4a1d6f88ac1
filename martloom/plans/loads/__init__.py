"""Jobs that load landed ad-platform responses into warehouse tables."""
