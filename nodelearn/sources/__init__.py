"""Readers and writers of the graph inputs."""
