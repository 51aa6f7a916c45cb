"""Named jobs: each reads the warehouse tables from a folder and returns a DataFrame."""
