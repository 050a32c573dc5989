"""Sources and sinks: input tables, CSV deliveries, stage outputs, saved models and scratch space."""
