"""Job entry points: batch, combined batch and streaming, and exports."""
