"""DataFrame transformations parameterized by column names and rules.

Keys may be heavily skewed, so no operator collects an entire group into a single task.
"""
