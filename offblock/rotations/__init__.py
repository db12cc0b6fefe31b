"""Delay propagation through aircraft rotations, taxi queues and the route network."""
