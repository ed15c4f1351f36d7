"""Build and publish the warehouse from raw snapshots: cleaning, routing, modelling, loading and merging."""
