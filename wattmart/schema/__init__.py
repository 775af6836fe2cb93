"""Schema definitions for the warehouse tables and their inputs."""
