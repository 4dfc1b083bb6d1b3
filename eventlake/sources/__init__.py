"""Sources: the envelope stream, warehouse tables, landing files and generators."""
