"""Multi-step jobs that write tables to a store.

Most take a `Transaction` to write to, so the output of several jobs can be committed as one version.
"""
