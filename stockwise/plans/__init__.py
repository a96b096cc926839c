"""Report plans: inputs of a run, snapshots, tracker and runnable queries."""
