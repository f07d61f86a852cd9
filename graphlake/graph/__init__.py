"""Graph operations on the dataset: edges, statistics, lookups, commit history and source trees."""
