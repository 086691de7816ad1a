"""Graph algorithms on a DataFrame of edges with the columns `src` and `dst`.

Each iteration runs a join and an aggregation, then checkpoints its state to the shared scratch
folder. Both sides of a join are then plain scans of known size, so Spark broadcasts a small side or
else splits the skewed partitions caused by hubs (high-degree nodes). Messages to a hub are
partially aggregated before the shuffle.
"""
